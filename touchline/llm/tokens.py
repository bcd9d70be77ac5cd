"""Batch tokenization that encodes each distinct word once and caches the result.

Typical tokenizers never merge across the space before a word, the end of a word or a single
newline, so text can be split at those points into chunks that are encoded independently. Most
chunks recur, so their token ids are read from the cache instead of being recomputed.
"""

import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path
from string import ascii_letters
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from touchline.llm.ragged import (
    to_binary_array,
    sizes_to_offsets,
    get_bytes_and_offsets,
    to_list_array,
)

CACHE_BYTES = 48 << 20
MAX_TOKENIZER_BYTES = 64 << 20

# Every non-ASCII whitespace character starts with one of these bytes in UTF-8.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
_PROBE_TEXT = (
    "It's  a\n\n b, \t 1 2 \u00a0 É e\u0301 \u0301 'll ΟΔΟΣ Σ 語 ! So..\nit\nis.\nA "
)

# Bit flags that classify bytes when finding chunk boundaries.
_OPENS, _LETTER, _MARK = 1, 2, 4

T = TypeVar("T")
ChunkEncoder = Callable[[Sequence[str]], pa.ListArray]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the `TOKENIZER_DIR` env var."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class SharedTokenizer:
    """Broadcasts a tokenizer's JSON definition, so executors don't need a copy of the file."""

    def __init__(self, spark: SparkSession, path: str):
        if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
            raise ValueError(f"{path} is too large for a tokenizer")
        self._shared = spark.sparkContext.broadcast(
            {"json": Path(path).read_text("utf-8")}
        )

    @property
    def definition(self) -> str:
        """The tokenizer's JSON definition."""
        return self._shared.value["json"]

    def encoder(self, factory: Callable[[str], T]) -> T:
        """Return `factory(definition)`, built once per worker so that tasks reuse its cache."""
        if "encoder" not in self._shared.value:
            self._shared.value["encoder"] = factory(self.definition)
        return self._shared.value["encoder"]


class TextEncoder:
    """Encodes texts chunk by chunk, with a bounded cache of encoded chunks."""

    def __init__(self, encode_chunks: ChunkEncoder, added_tokens: Sequence[str]):
        self._encode_chunks = encode_chunks
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._roles = np.where(np.arange(256) > ord(" "), _OPENS, 0).astype(np.uint8)
        self._roles[list(ascii_letters.encode())] |= _LETTER
        self._roles[list(b".,;:!?")] |= _MARK
        self._roles[
            _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in added_tokens]
        ] = 0

        # If chunking changes the token ids, fall back to splitting only at spaces, then not at all.
        probe = " ".join([_PROBE_TEXT, *added_tokens, _PROBE_TEXT])
        for fallback_mask in (_OPENS, 0):
            if (
                self.encode(pa.array([probe]))[0].tolist()
                != encode_chunks([probe])[0].as_py()
            ):
                self._roles &= fallback_mask

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending `end_id` to each text if given."""
        data, text_offsets = get_bytes_and_offsets(texts)
        chunk_offsets = self._cuts(data, text_offsets)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()

        encoded = self._look_up(chunks.dictionary).take(chunks.indices)
        ids = encoded.flatten().to_numpy()
        token_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        if end_id is None:
            return ids, token_offsets.astype(np.int64)
        return np.insert(ids, token_offsets[1:], end_id), token_offsets + np.arange(
            len(token_offsets)
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        flags = self._roles[data]
        can_start_word, is_letter, is_punct = (
            flags & flag > 0 for flag in (_OPENS, _LETTER, _MARK)
        )
        is_single_newline = (
            (is_letter | is_punct)[:-2] & (data[1:-1] == ord("\n")) & can_start_word[2:]
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & can_start_word[1:]
        is_boundary[1:-1] |= is_letter[:-1] & is_punct[1:]
        is_boundary[1:-2] |= is_single_newline
        is_boundary[2:-1] |= is_single_newline
        # Don't split before a text's last byte: the lookahead byte belongs to the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct `chunks`, evicting all others if the cache is full."""
        chunk_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))

        decoded = [
            chunk.decode(errors="replace")
            for chunk in misses.to_numpy(zero_copy_only=False)
        ]
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_chunks(decoded)])
        ids = self._ids.take(cache_indices)
        if self._chunks.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._chunks, self._ids = chunks, ids
        return ids


def library_encoder(definition: str) -> TextEncoder:
    """Build a `tokenizers`-backed encoder that doesn't pad, truncate or add special tokens."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_chunks(chunks: Sequence[str]) -> pa.ListArray:
        batches = (chunks[i : i + 4096] for i in range(0, len(chunks), 4096))
        encodings = (
            tokenizer.encode_batch_fast(b, add_special_tokens=False) for b in batches
        )
        ids, sizes = [], []
        for encoding in chain.from_iterable(encodings):
            ids += encoding.ids
            sizes.append(len(encoding))
        return to_list_array(
            np.array(ids, np.int32), sizes_to_offsets(np.array(sizes, np.int64))
        )

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return TextEncoder(encode_chunks, added_tokens)


def get_max_token_id(definition: str) -> int:
    """Return the largest token id in the vocabulary, including added tokens."""
    return max(
        Tokenizer.from_str(definition).get_vocab(with_added_tokens=True).values()
    )
