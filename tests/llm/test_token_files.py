"""Tests for lossless round trips, ordering and random access of bit-packed token IDs."""

from io import BytesIO

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.comparing import values
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_random_text,
    with_conflicting_columns,
)
from touchline.llm.bit_packing import PackedReader, PackedWriter, pack_bits, unpack_bits
from touchline.llm.queries import WORD_TOKENIZER
from touchline.llm.token_files import read_token_files, write_token_files
from touchline.llm.tokens import get_tokenizer_path


@pytest.fixture
def tokenizer():
    return get_tokenizer_path(WORD_TOKENIZER)


@pytest.mark.parametrize("width", range(1, 33))
def test_ids_are_packed_as_one_little_endian_integer(width):
    for count in (0, 1, 8, 21):
        ids = np.random.default_rng(width).integers(0, 2**width, count)
        expected_int = sum(int(value) << i * width for i, value in enumerate(ids))
        packed = pack_bits(ids, width)
        assert packed == expected_int.to_bytes((count * width + 7) // 8, "little")
        assert unpack_bits(packed, width, count).tolist() == ids.tolist()


def test_reads_any_range_and_rejects_invalid_input():
    buffer, ids = BytesIO(), np.arange(30) * 200
    writer = PackedWriter(buffer, width=13, block_ids=7)
    for chunk in np.split(ids, [3, 3, 25]):
        writer.append(chunk)
    writer.finish()
    reader = PackedReader(buffer)
    for start in range(31):
        for end in range(start, 31):
            assert reader.read(start, end - start).tolist() == ids[start:end].tolist()
    with pytest.raises(IndexError):
        reader.read(29, 2)
    with pytest.raises(ValueError, match="not a complete"):
        PackedReader(BytesIO(buffer.getvalue()[:-1]))
    with pytest.raises(ValueError, match="don't fit"):
        pack_bits(ids, 12)


def test_corpus_round_trips_in_doc_id_order(spark, tokenizer, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text("long", 30_000),
        *(make_random_text(n, n) for n in range(100)),
    ]
    output_dir = str(tmp_path / "token files")
    reference_tokenizer = Tokenizer.from_file(tokenizer)
    write_token_files(
        create_documents_df(spark, texts), tokenizer, 2, output_dir, block_ids=1000
    )

    expected, offset = [], 0
    for doc_id, text in enumerate(texts):
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, offset, len(ids), np.array(ids, "<u4").tobytes()))
        offset += len(ids)
    columns = ("doc_id", "start", "n_tokens", "ids")
    assert values(read_token_files(spark, output_dir), *columns) == expected
    filtered_df = read_token_files(spark, output_dir, col("doc_id") == 60)
    assert values(filtered_df, *columns) == [expected[60]]
    total_bytes = sum(
        path.stat().st_size for path in (tmp_path / "token files").glob("ids/*.bits")
    )
    assert 2 * offset < total_bytes < 2.02 * offset
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            create_documents_df(spark, ["other"]), tokenizer, 2, output_dir
        )


def test_handles_nulls_duplicate_ids_and_conflicting_columns(
    spark, tokenizer, tmp_path
):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, ["a", "a", None], ids=[-1, -1, None])
    )
    write_token_files(docs_df, tokenizer, 70_000, str(tmp_path))
    assert values(
        read_token_files(spark, str(tmp_path)), "doc_id", "start", "n_tokens"
    ) == [
        (None, 0, 1),
        (-1, 1, 2),
        (-1, 3, 2),
    ]


def test_empty_input_round_trips(spark, tokenizer, tmp_path):
    write_token_files(create_documents_df(spark, []), tokenizer, 2, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []
