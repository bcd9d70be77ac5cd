"""Test the rank-array BPE encoder and the decoder against the `tokenizers` library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.comparing import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_random_text,
    table,
    with_conflicting_columns,
)
from touchline.llm import tokens
from touchline.llm.byte_pairs import BytePairCodec, decode, encode
from touchline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from touchline.llm.ragged import to_list_array
from touchline.llm.tokens import library_encoder, get_tokenizer_path

TEXT_FRAGMENTS = st.sampled_from(
    [*" \n.,1", "  ", "\u00a0", "'s", "the", "aaa", "<|endoftext|>", "Σ"]
)
TEXT_BATCHES = st.lists(
    st.lists(TEXT_FRAGMENTS | st.text(max_size=4)).map("".join), min_size=1, max_size=5
)
HYPOTHESIS_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def definition(tokenizer_name):
    return Path(get_tokenizer_path(tokenizer_name)).read_text(encoding="utf-8")


def expected_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(definition(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(definition(BYTE_TOKENIZER))


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def chunks_agree_with_whole_texts(request):
    chunked_encoder = library_encoder(definition(request.param))
    reference = Tokenizer.from_str(definition(request.param))

    def matches_reference(texts):
        return to_list_array(
            *chunked_encoder.encode(pa.array(texts))
        ).tolist() == expected_ids(reference, texts)

    return matches_reference


@HYPOTHESIS_SETTINGS
@given(texts=TEXT_BATCHES)
def test_encoding_matches_library_and_round_trips(codec, library, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.tolist() == expected_ids(library, texts)
    assert codec.decode(ids).tolist() == texts


@HYPOTHESIS_SETTINGS
@given(texts=TEXT_BATCHES)
def test_chunking_preserves_token_ids(chunks_agree_with_whole_texts, texts):
    assert chunks_agree_with_whole_texts(texts)


def test_full_cache_preserves_token_ids(chunks_agree_with_whole_texts, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 500)
    assert all(
        chunks_agree_with_whole_texts([make_random_text(n % 3, 5 * n)])
        for n in range(12)
    )


@pytest.mark.parametrize("pair", ["  ", ".\n"])
def test_chunking_does_not_split_merge_pairs(pair):
    tokenizer = Tokenizer(
        models.BPE({" ": 0, pair: 1, "t": 2, ".": 3, "\n": 4}, [tuple(pair)])
    )
    ids, _ = library_encoder(tokenizer.to_str()).encode(pa.array([f"t{pair}t"]))
    assert ids.tolist() == [2, 1, 2]


def test_encodes_words_below_and_above_length_limit(codec, library):
    letters = make_random_text(1, 20_000).replace(" ", "")
    texts = [
        text
        for n in (*range(55, 70), 100_000)
        for text in (letters[:n], "a" * n, "=" * n)
    ]
    assert codec.encode(pa.array(texts)).tolist() == expected_ids(library, texts)


def test_handles_edge_case_rows_and_conflicting_columns(spark, library):
    texts = ["x", "x", "x", *EDGE_CASE_TEXTS]
    doc_ids = [None, 0, 0, *range(1, len(EDGE_CASE_TEXTS) + 1)]
    docs_df = with_conflicting_columns(create_documents_df(spark, texts, doc_ids))
    encoded_df = encode(docs_df, get_tokenizer_path(BYTE_TOKENIZER), with_decoded=True)
    expected_texts = [text or "" for text in texts]
    expected = zip(doc_ids, expected_ids(library, texts), expected_texts, strict=True)
    assert values(encoded_df, "doc_id", "ids", "decoded") == list(expected)


def test_decode_handles_partial_characters_and_unknown_or_null_ids(spark, library):
    partial_char_ids = library.encode("a語b").ids[:2] + [50256]
    rows = [(0, partial_char_ids), (1, [64, None, 99_999, -1, 65]), (2, None), (3, [])]
    encoded_df = table(spark, rows, "doc_id long, ids array<int>")
    decoded_df = decode(encoded_df, get_tokenizer_path(BYTE_TOKENIZER))
    expected_text = library.decode(partial_char_ids, skip_special_tokens=False)
    assert values(decoded_df, "doc_id", "text") == [
        (0, expected_text),
        (1, "ab"),
        (2, ""),
        (3, ""),
    ]


def test_encode_handles_empty_input_and_rejects_non_byte_level_tokenizer(spark):
    assert (
        encode(
            create_documents_df(spark, []), get_tokenizer_path(BYTE_TOKENIZER)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="byte-level"):
        encode(create_documents_df(spark, []), get_tokenizer_path(WORD_TOKENIZER))
