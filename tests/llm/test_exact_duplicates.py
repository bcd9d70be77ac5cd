"""Test which row exact deduplication keeps, including across batches, restarts and hash collisions."""

import os
from pathlib import Path

from pyspark.sql.functions import length

from tests.comparing import values
from tests.llm.samples import (
    create_documents_df,
    make_random_text,
    uses_python_worker,
    with_conflicting_columns,
)
from touchline.llm.exact_duplicates import (
    DigestIndex,
    drop_exact_duplicates,
    exact_duplicate_groups,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark):
    long_text = make_random_text(1, 100_000)
    texts = ["é b", "é\t\nb", " éb\r", "É b", "é\u00a0b", None, "", " "]
    texts += [long_text, long_text + ".", long_text]
    groups_df = exact_duplicate_groups(create_documents_df(spark, texts))
    assert values(groups_df, *RESULT_COLUMNS) == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        (5, 7, 3, False),
        (6, 7, 3, False),
        (7, 7, 3, True),
        (8, 8, 2, True),
        (9, 9, 1, True),
        (10, 8, 2, False),
    ]
    assert not uses_python_worker(groups_df)


def test_state_persists_in_rocksdb_across_batches_and_restarts(spark, tmp_path):
    index = DigestIndex(
        spark, str(tmp_path / "corpus"), str(tmp_path / "state"), files_per_batch=1
    )
    create_documents_df(spark, ["ab", "c", "ab"]).repartition(2).write.parquet(
        index.corpus
    )
    index.catch_up()
    create_documents_df(spark, ["a b"], ids=[9]).coalesce(1).write.mode(
        "append"
    ).parquet(index.corpus)
    assert values(index.verdicts(), *RESULT_COLUMNS) == [
        (0, 9, 3, False),
        (1, 1, 1, True),
        (2, 9, 3, False),
        (9, 9, 3, True),
    ]
    assert "RocksDB" in Path(index.state, "stream/offsets/2").read_text()
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_processes_late_file_with_old_modification_time(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path / "corpus"), str(tmp_path / "state"))
    create_documents_df(spark, ["a"]).coalesce(1).write.parquet(index.corpus)
    index.catch_up()
    processed_files = set(Path(index.corpus).glob("*.parquet"))
    late_df = create_documents_df(spark, ["a", "b", "b"], ids=[1, 2, 3])
    late_df.coalesce(1).write.mode("append").parquet(index.corpus)
    (late_file,) = set(Path(index.corpus).glob("*.parquet")) - processed_files
    os.utime(late_file, (1, 1))
    assert values(index.verdicts(), *RESULT_COLUMNS) == [
        (0, 0, 2, True),
        (1, 0, 2, False),
        (2, 2, 2, True),
        (3, 2, 2, False),
    ]
    assert values(index.survivors(), "doc_id") == [(0,), (2,)]


def test_hash_collision_does_not_merge_distinct_texts(spark, tmp_path):
    index = DigestIndex(
        spark, str(tmp_path / "corpus"), str(tmp_path / "state"), digest=length
    )
    create_documents_df(spark, ["ab", "a  b", "cd", "c d", "ef"]).write.parquet(
        index.corpus
    )
    assert values(index.verdicts(), *RESULT_COLUMNS) == [
        (0, 1, 2, False),
        (1, 1, 2, True),
        (2, 3, 2, False),
        (3, 3, 2, True),
        (4, 4, 1, True),
    ]


def test_plain_parquet_scan_is_streamed_in_place(spark, tmp_path):
    create_documents_df(spark, ["a"]).coalesce(1).write.parquet(
        str(tmp_path / "my corpus")
    )
    (file,) = (tmp_path / "my corpus").glob("*.parquet")
    for path in (file, file.parent):
        row = exact_duplicate_groups(spark.read.parquet(str(path))).first()
        assert row.kept and row.locator.file.endswith(file.name)


def test_dedup_respects_scan_filter(spark, tmp_path):
    create_documents_df(spark, ["a", "a", "a"]).write.parquet(str(tmp_path / "corpus"))
    docs_df = spark.read.parquet(str(tmp_path / "corpus")).where("doc_id > 0")
    assert values(drop_exact_duplicates(docs_df), "doc_id") == [(1,)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    base_df = create_documents_df(
        spark, ["a", "a", "a", "b", "b", "c"], ids=[1, 1, None, None, None, 1]
    )
    docs_df = with_conflicting_columns(base_df)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert sorted(
        (row.text, row.doc_id, row.locator) for row in deduped_df.collect()
    ) == [
        ("a", 1, "locator"),
        ("b", None, "locator"),
        ("c", 1, "locator"),
    ]


def test_handles_empty_input(spark):
    assert exact_duplicate_groups(create_documents_df(spark, [])).collect() == []
