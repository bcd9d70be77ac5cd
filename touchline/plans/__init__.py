"""Batch jobs. Each reads from a `Landing`, writes to a `Warehouse`, and is safe to rerun.

A job's `(spark, source)` wrapper runs it in a trial warehouse and returns the result.
"""
