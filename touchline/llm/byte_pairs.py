"""Byte-level BPE encoding and decoding of whole texts, without a shuffle.

A `tokenizers` library file supplies the vocabulary, the merges and the pre-tokenization rule.
Merges are applied by `rank_arrays` and produce the same ids as that library. Added tokens, such as
an end-of-text marker, are matched wherever their text occurs.
"""

import json
import re
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col
from tokenizers.pre_tokenizers import ByteLevel

from touchline.llm.corpus import alias_passthrough_columns, select_texts
from touchline.llm.ragged import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    to_list_array,
    slice_by_size,
    rebatch_by_text_size,
)
from touchline.llm.rank_arrays import TOMBSTONE, MergeTable
from touchline.llm.tokens import SharedTokenizer, TextEncoder

# The vocabulary maps these printable bytes to themselves, and the rest to code points from U+0100.
_VISIBLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
# During merging, each added token is a one-character placeholder word. Their code points start here.
_FIRST_PLACEHOLDER = 0x200


def encode(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, token `ids` and optionally the `decoded` round trip.

    Null or empty text yields no tokens. Rows are independent, so `doc_id` may be null or duplicated.
    """
    shared_tokenizer = _broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_tokenizer.encoder(BytePairCodec)
        for batch in rebatch_by_text_size(batches):
            columns = {"doc_id": batch["doc_id"], "ids": codec.encode(batch["text"])}
            if with_decoded:
                columns["decoded"] = codec.decode(columns["ids"])
            yield pa.record_batch(columns)

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return select_texts(docs).mapInArrow(encode_batches, schema)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row of `encoded(doc_id, ids)`, returning `doc_id` and `text`.

    Null and unknown token ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    shared_tokenizer = _broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared_tokenizer.encoder(BytePairCodec)
        for batch in batches:
            for row_slice in slice_by_size(
                4 * pc.list_value_length(batch["ids"]).to_numpy()
            ):
                texts = codec.decode(batch["ids"][row_slice])
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": texts}
                )

    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    df = alias_passthrough_columns(encoded, "doc_id", "ids").select(
        col("doc_id").cast("long"), ids
    )
    return df.mapInArrow(decode_batches, "doc_id long, text string")


class BytePairCodec:
    """Per-task encoder and decoder built from a byte-level BPE tokenizer's JSON definition."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        vocabulary = tokenizer["model"]["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }
        pairs = (
            m.split(" ") if isinstance(m, str) else m
            for m in tokenizer["model"]["merges"]
        )
        merge_rules = [
            (vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs
        ]
        self._merges = MergeTable(np.array(merge_rules, np.int64).reshape(-1, 3))

        unused_points = count(0x100)
        code_points = [
            byte if byte in _VISIBLE_BYTES else next(unused_points)
            for byte in range(256)
        ]
        self._symbols = np.array(
            [TOMBSTONE] * _FIRST_PLACEHOLDER + list(added_tokens.values()), np.int32
        )
        self._symbols[code_points] = [
            vocabulary[chr(code_point)] for code_point in code_points
        ]
        self._stand_ins = {
            token: chr(_FIRST_PLACEHOLDER + n) for n, token in enumerate(added_tokens)
        }
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._encoder = TextEncoder(self._encode_chunks, list(added_tokens))

        byte_decoder = dict(zip(code_points, range(256), strict=True))
        id_to_bytes = {
            n: token.translate(byte_decoder).encode("latin-1")
            for token, n in vocabulary.items()
        }
        id_to_bytes |= {n: token.encode() for token, n in added_tokens.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return to_list_array(*self._encoder.encode(texts))

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        unknown_id = len(self._spellings) - 1
        ids = np.minimum(
            encoded.flatten().fill_null(unknown_id).to_numpy().view(np.uint32),
            unknown_id,
        )
        data, token_offsets = get_bytes_and_offsets(self._spellings.take(ids))
        texts = to_binary_array(
            data,
            token_offsets[sizes_to_offsets(pc.list_value_length(encoded).to_numpy())],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: Sequence[str]) -> pa.ListArray:
        words, chunk_offsets = [], [0]
        for chunk in chunks:
            for piece in self._added.split(chunk):
                if piece in self._stand_ins:
                    words.append(self._stand_ins[piece])
                else:
                    words += [word for word, _ in self._split(piece)]
            chunk_offsets.append(len(words))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word_offsets = sizes_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        tokens = self._merges.apply(self._symbols[code_points], word_offsets)
        return to_list_array(
            tokens[tokens != TOMBSTONE],
            sizes_to_offsets(tokens != TOMBSTONE)[word_offsets[chunk_offsets]],
        )


def _broadcast_tokenizer(spark: SparkSession, path: str) -> SharedTokenizer:
    """Broadcast a tokenizer, rejecting any options that the codec would silently ignore."""
    shared_tokenizer = SharedTokenizer(spark, path)
    tokenizer = json.loads(shared_tokenizer.definition)
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        model["type"] != "BPE" or any(model.get(option) for option in options),
        pre_tokenizer.get("type") != "ByteLevel" or tokenizer["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in tokenizer["added_tokens"]
        ),
    ]
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return shared_tokenizer
