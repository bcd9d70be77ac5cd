"""Tests for repeated passage removal against a brute-force n-gram count."""

from collections import Counter
from random import Random

import pytest

from tests.comparing import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_random_text,
    with_conflicting_columns,
    split_words,
)
from touchline.llm.passages import remove_repeated_passages


def expected_removed_positions(texts, width):
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(width)
        }
        for ngrams in ngrams_by_doc
    ]


@pytest.mark.parametrize("width, shard_bytes", [(1, 1 << 20), (9, 300), (35, 1 << 20)])
def test_removals_match_brute_force(spark, width, shard_bytes):
    rng = Random(width)
    passage = make_random_text("passage", 35)
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text("long", 30_000) + f" {passage}",
        "again " * 500,
        passage[:-7],
    ]
    texts += [
        f"{make_random_text(n, n)} {passage} {make_random_text(-n, 3)}"
        for n in range(60)
    ]
    texts += [" ".join(rng.choices("abc", k=rng.randrange(80))) for _ in range(60)]
    deduplicated_df = remove_repeated_passages(
        create_documents_df(spark, texts), width, shard_bytes
    )
    rows = sorted(deduplicated_df.collect())
    for row, text, removed_positions in zip(
        rows, texts, expected_removed_positions(texts, width), strict=True
    ):
        assert (row.n_words, row.n_removed) == (
            len(split_words(text)),
            len(removed_positions),
        )
        assert split_words(row.text) == [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ]
        assert {
            i for start, end in row.removed for i in range(start, end)
        } == removed_positions
        assert not any(end in removed_positions for _, end in row.removed)


def test_preserves_whitespace_and_does_not_match_across_document_boundaries(spark):
    docs_df = create_documents_df(
        spark, [" x\ta b\nc  y\n", "a  b c", "p q", "r", "p q r"]
    )
    assert values(remove_repeated_passages(docs_df, 3), "doc_id", "text") == [
        (0, " x\ty\n"),
        (1, ""),
        (2, "p q"),
        (3, "r"),
        (4, "p q r"),
    ]


def test_handles_nulls_duplicate_ids_and_conflicting_columns(spark):
    docs_df = create_documents_df(
        spark, ["a b", "a b", "c d", None], ids=[1, 1, None, 2]
    )
    assert values(
        remove_repeated_passages(with_conflicting_columns(docs_df), 2), "doc_id", "text"
    ) == [
        (None, "c d"),
        (1, ""),
        (1, ""),
        (2, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
