"""Test that packed sequences contain every token exactly once, with no gaps and little padding."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows, values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from touchline.llm.packing import (
    harmonic_bin_pack,
    pack,
    build_padded_sequences,
    compute_piece_offsets,
)
from touchline.llm.queries import BYTE_TOKENIZER
from touchline.llm.ragged import sizes_to_offsets
from touchline.llm.tokens import get_tokenizer_path

TEXTS = [
    *EDGE_CASE_TEXTS,
    make_random_text("long", 20_000),
    *(make_random_text(n, n) for n in range(300)),
]


@pytest.fixture
def tokenizer():
    return get_tokenizer_path(BYTE_TOKENIZER)


def test_class_k_bins_hold_k_pieces_and_partial_bins_are_merged():
    sequence_ids, offsets = harmonic_bin_pack(
        np.array([3, 4, 4, 4, 5, 6, 6, 7, 12]), 12
    )
    assert sequence_ids.tolist() == [0, 1, 1, 1, 2, 2, 0, 4, 5]
    assert offsets.tolist() == [6, 0, 4, 8, 0, 5, 0, 0, 0]


@pytest.mark.parametrize(
    "slack, lengths",
    [(2048, [2048, 1500, 2048, 1016]), (16, [2048, 1024, 409, 66, 1, 2048, 1016])],
)
def test_resplits_piece_only_when_padding_exceeds_slack(slack, lengths):
    assert (
        np.diff(
            compute_piece_offsets(sizes_to_offsets([3548, 2048, 1016]), 2048, slack)
        ).tolist()
        == lengths
    )


@pytest.mark.parametrize("typical_length", [20, 600, 5000])
def test_padding_is_under_three_percent(typical_length):
    sizes = (
        np.random.default_rng(1).lognormal(np.log(typical_length), 1, 5000).astype(int)
        + 1
    )
    lengths = np.sort(np.diff(compute_piece_offsets(sizes_to_offsets(sizes), 2048, 16)))
    sequence_ids, _ = harmonic_bin_pack(lengths, 2048)
    assert sizes.sum() > 0.97 * 2048 * len(set(sequence_ids))


def test_packs_every_token_exactly_once(spark, tokenizer):
    pieces_df = pack(
        create_documents_df(spark, TEXTS),
        tokenizer,
        1,
        capacity=512,
        shard_bytes=100_000,
    )
    padded = {
        row.sequence_id: row
        for row in build_padded_sequences(pieces_df, 7, 512).collect()
    }
    rows = pieces_df.collect()
    tokens_by_doc = defaultdict(list)
    sequence_sizes = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_sizes[
            row.sequence_id
        ] and row.ids_crc32 == zlib.crc32(row.ids)
        assert (
            padded[row.sequence_id].ids[4 * row.offset :][: 4 * row.length] == row.ids
        )
        sequence_sizes[row.sequence_id] += row.length
    for row in sorted(rows, key=lambda row: row.start):
        assert row.start == len(tokens_by_doc[row.doc_id])
        tokens_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()

    reference = Tokenizer.from_file(tokenizer)
    assert tokens_by_doc == {
        n: [*reference.encode(text or "").ids, 1] for n, text in enumerate(TEXTS)
    }
    assert all(row.doc_tokens == len(tokens_by_doc[row.doc_id]) for row in rows)
    for sequence_id, size in sequence_sizes.items():
        assert size == sum(padded[sequence_id].lengths) <= 512
        assert np.frombuffer(padded[sequence_id].ids, "<u4")[size:].tolist() == [7] * (
            512 - size
        )


def test_layout_is_independent_of_partitioning_and_with_ids_flag(spark, tokenizer):
    docs_df = create_documents_df(spark, TEXTS)
    layout_df = pack(docs_df.repartition(2), tokenizer, 1, with_ids=False)
    assert_same_rows(layout_df, pack(docs_df, tokenizer, 1).drop("ids"))


def test_handles_edge_case_rows_and_conflicting_columns(spark, tokenizer):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, ["a", "a", None], ids=[1, 1, None])
    )
    assert values(pack(docs_df, tokenizer, 1), "doc_id", "length", "offset") == [
        (None, 1, 4),
        (1, 2, 0),
        (1, 2, 2),
    ]


def test_handles_empty_input(spark, tokenizer):
    assert pack(create_documents_df(spark, []), tokenizer, 1).collect() == []
