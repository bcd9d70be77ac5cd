"""Test the queries against reference SQL on sample tables, and the pipeline on synthetic cases."""

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparing import assert_same_rows, values
from tests.league import get_sample_data_dir
from tests.llm.samples import replace_words, get_physical_plan, make_random_text, table
from touchline.llm import plain_sql, queries
from touchline.llm.tokens import get_tokenizer_path

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string"
)


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicates, plain_sql.NEAR_DUPLICATES),
        (queries.exact_duplicates, plain_sql.EXACT_DUPLICATES),
        (queries.repeated_passages, plain_sql.REPEATED_PASSAGES),
    ],
    ids=["near", "exact", "passages"],
)
def test_query_matches_reference_sql(spark, query, statement):
    data_dir = get_sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        assert_same_rows(
            query(spark, data_dir), connection.sql(statement).to_arrow_table()
        )


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (queries.bpe_round_trip, 0),
        (queries.pseudonymised_texts, 0),
        (queries.packed_pieces, 1),
        (queries.repeated_passages, 3),
    ],
)
def test_query_plan_has_single_scan_and_expected_shuffles(spark, query, shuffles):
    result_df = query(spark, get_sample_data_dir("sf0.001"))
    assert result_df.collect()
    final_plan = get_physical_plan(result_df).partition("Initial Plan")[0]
    assert (final_plan.count("FileScan"), final_plan.count("- Exchange")) == (
        1,
        shuffles,
    )


def pack_and_decode_texts(spark, data_dir, ids_and_texts):
    rows = [
        (doc_id, text, None, "host", None, "a clash") for doc_id, text in ids_and_texts
    ]
    table(spark, rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    tokens_by_doc = {}
    for doc_id, _, piece in values(
        corpus_pipeline.run(spark, data_dir), "doc_id", "start", "ids"
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(piece, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.BYTE_TOKENIZER))
    return {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    }


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The email address is fictitious.
    clean_text = make_random_text(1, 3000)
    pii_text = f"{make_random_text(2, 30)} ana.silva@example.com"
    rows = [
        (1, clean_text),
        (1, clean_text),
        (2, clean_text),
        (3, replace_words(clean_text, 5)),
        (4, pii_text),
    ]
    rows += [
        (5, "too short"),
        (6, "spam and eggs " * 50),
        (7, None),
        (None, make_random_text(3, 30)),
    ]
    decoded = pack_and_decode_texts(spark, str(tmp_path), rows)
    assert set(decoded) == {None, 1, 4} and decoded[1] == clean_text
    assert decoded[4].startswith(make_random_text(2, 30)) and len(decoded[4]) == len(
        pii_text
    )
    assert "ana.silva" not in decoded[4]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert pack_and_decode_texts(spark, str(tmp_path), []) == {}
