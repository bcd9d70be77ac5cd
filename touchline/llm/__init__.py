"""Pipeline steps that turn a text corpus into training data for language models.

Each step takes a DataFrame with its documented input columns, usually `doc_id` and `text`. Extra
columns never affect a step, regardless of their names. Null text is treated as empty unless noted
otherwise, texts are never truncated, and an empty input produces an empty result.
See README.md in this directory for an overview.
"""
