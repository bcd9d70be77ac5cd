"""Test the suffix array against a naive sort, and line deduplication against brute force."""

from collections import Counter
from os.path import commonprefix
from random import Random

import pytest

from tests.comparing import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    uses_python_worker,
    table,
    with_conflicting_columns,
)
from touchline.llm import line_runs, queries, suffix_array
from touchline.llm.corpus import WHITESPACE
from touchline.llm.line_runs import remove_repeated_line_runs
from touchline.llm.suffix_array import deduplicate_suffixes, rank_suffixes


@pytest.fixture(autouse=True)
def narrow_bands(monkeypatch):
    for module in (line_runs, suffix_array):
        monkeypatch.setattr(module, "BAND_BITS", 3)


def brute_force_line_dedup(texts, min_lines):
    doc_lines = [(text or "").split("\n") for text in texts]
    nonblank = [
        [(i, s) for i, x in enumerate(t) if (s := x.strip(WHITESPACE))]
        for t in doc_lines
    ]
    normalised_docs = [tuple(line for _, line in doc) for doc in nonblank]

    def get_line_runs(doc, length):
        return [doc[i : i + length] for i in range(len(doc) - length + 1)]

    longest_repeats = [0] * len(texts)
    for length in range(min_lines, 40):
        counts = Counter(
            run for doc in normalised_docs for run in get_line_runs(doc, length)
        )
        for n, doc in enumerate(normalised_docs):
            if any(counts[run] > 1 for run in get_line_runs(doc, length)):
                longest_repeats[n] = length
    seen = set()
    for n, lines in enumerate(doc_lines):
        covered = set()
        for i, run in enumerate(get_line_runs(normalised_docs[n], min_lines)):
            covered |= set(range(i, i + min_lines)) if run in seen else set()
            seen.add(run)
        ends = {i: nonblank[n][i + (i + 1 in covered)][0] for i in covered}
        removed_indices = {
            line for i in covered for line in range(nonblank[n][i][0], ends[i] + 1)
        }
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield n, deduped_text, len(lines), len(removed_indices), longest_repeats[n]


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = Random(5)
    sequences = [
        [rng.choice((-(2**62), 5, 2**62)) for _ in range(n)] for n in range(1, 15)
    ]
    sequences += [sequences[-1], sequences[-1][:-1] + [7], [5] * 12]
    rows = [
        (sequence_id, offset, symbol, len(sequence) - offset, len(sequence))
        for sequence_id, sequence in enumerate(sequences)
        for offset, symbol in enumerate(sequence)
    ]
    schema = "owner int, place int, symbol long, length int, stretch_length int"

    suffixes = sorted(
        tuple(sequences[sequence_id][offset:]) for sequence_id, offset, *_ in rows
    )
    distinct = sorted(set(suffixes))
    neighbours = zip([(), *distinct[:-1]], distinct, [*distinct[1:], ()], strict=True)
    suffix_array_df = deduplicate_suffixes(rank_suffixes(table(spark, rows, schema)))
    assert values(suffix_array_df, "rank", "copies", "length", "lcp", "next_lcp") == [
        (
            suffixes.index(s),
            suffixes.count(s),
            len(s),
            *(len(commonprefix([s, n])) for n in (a, b)),
        )
        for a, s, b in neighbours
    ]


@pytest.mark.parametrize("min_lines", [1, 3])
def test_line_dedup_matches_brute_force(spark, min_lines):
    rng = Random(min_lines)
    lines = ["a", "b", "c", "d", "e", " a\r", "", "\t"]
    texts = ["\n".join(rng.choices([*lines, f"own {n}"], k=n % 25)) for n in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        texts[24],
        "\n".join(f"line {n}" for n in range(20_000)) + "\na\nb\nc",
    ]
    deduped_df = remove_repeated_line_runs(create_documents_df(spark, texts), min_lines)
    columns = ("doc_id", "text", "n_lines", "n_removed", "longest_repeat")
    assert values(deduped_df, *columns) == list(
        brute_force_line_dedup(texts, min_lines)
    )
    assert not uses_python_worker(deduped_df)


def test_query_removes_single_line_duplicates(spark, tmp_path):
    texts = ["a\nshared\nb", "c\nshared\nd", "alone", "alone", "e\nf\ne"]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    deduped_df = queries.repeated_line_runs(spark, str(tmp_path))
    assert values(deduped_df, "doc_id", "text", "removed", "longest_repeat") == [
        (0, "a\nshared\nb", [], 1),
        (1, "c\nd", [(1, 2)], 1),
        (2, "alone", [], 1),
        (3, "", [(0, 1)], 1),
        (4, "e\nf", [(2, 3)], 1),
    ]


@pytest.mark.parametrize("min_lines", [1, 2])
def test_handles_long_repeat_requiring_many_prefix_doubling_rounds(spark, min_lines):
    deduped_df = remove_repeated_line_runs(
        create_documents_df(spark, ["again\n" * 1100]), min_lines
    )
    assert values(deduped_df, "text", "n_removed", "longest_repeat") == [
        ("again\n", 1099, 1099)
    ]


@pytest.mark.parametrize(
    "options, kept, removed",
    [({}, "x\n\ny", [(1, 4), (6, 7)]), ({"min_lines": 2}, "x\n\ny\nb", [(1, 4)])],
)
def test_handles_edge_case_rows_and_conflicting_columns(spark, options, kept, removed):
    texts = ["a\nb", "a\nb", "x\na\n\nb\n\ny\nb", "a\nb\nz", None]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, texts, ids=[1, 1, 2, None, 3])
    )
    assert values(
        remove_repeated_line_runs(docs_df, **options), "doc_id", "text", "removed"
    ) == [
        (None, "z", [(0, 2)]),
        (1, "a\nb", []),
        (1, "a\nb", []),
        (2, kept, removed),
        (3, "", []),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_line_runs(create_documents_df(spark, [])).collect() == []
