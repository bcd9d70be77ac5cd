"""Streaming queries that update stored tables as responses arrive.

Responses can arrive months late and must never be dropped, so no stream uses a watermark. Each
batch handler writes its output first and its ledger last. A micro-batch replayed after a restart
therefore either repeats the same work or finds nothing new.
"""
