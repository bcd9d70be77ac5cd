"""Test the I/O cost and crash safety of replacing rows in keyed tables."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.comparing import values
from tests.test_scaling import explain_plan
from touchline.game import GAMEWEEK_KEY
from touchline.storage import tables
from touchline.storage.pointer import Pointer, Snapshot
from touchline.storage.scratch import new_scratch_path, get_checkpoint_dir

SCHEMA = "season_id bigint, gameweek int, note string"
KEY_SCHEMA = "season_id bigint, gameweek int"
INITIAL_ROWS = [
    (-1, 1, "a"),
    (1, 1, "b"),
    (1, 1, "c"),
    (1, 2, "d"),
    (2, 1, "e"),
    (500, 1, "f"),
]


@pytest.fixture
def table(warehouse):
    return warehouse.table("notes", SCHEMA, GAMEWEEK_KEY, ["gameweek"])


def replace_rows(table, rows, also_clear=()):
    df = table.spark.createDataFrame(rows, SCHEMA)
    keys = [*(row[:2] for row in rows), *also_clear]
    table.replace(df, table.spark.createDataFrame(keys, KEY_SCHEMA))


def content(table):
    return values(table.read(), *table.columns)


def files(table):
    return {
        path: path.stat().st_mtime_ns for path in Path(table.path).rglob("*.parquet")
    }


def test_unwritten_table_is_empty(table):
    assert content(table) == []


def test_replaces_all_rows_for_key_without_reading_or_rewriting_other_data(
    table, monkeypatch
):
    replace_rows(table, INITIAL_ROWS)
    files_before = files(table)
    with monkeypatch.context() as patch:
        patch.delattr(tables.KeyedTable, "_scan")
        replace_rows(table, [(1, 1, "new")])
    assert content(table) == [(-1, 1, "a"), (1, 1, "new"), *INITIAL_ROWS[3:]]
    assert files_before.items() <= files(table).items()
    new_files = files(table).keys() - files_before.keys()
    assert sorted(
        (path.parts[-3], pq.read_metadata(path).num_rows) for path in new_files
    ) == [
        ("keys", 1),
        ("rows", 1),
    ]


def test_deletes_key_without_rows_even_if_partition_becomes_empty(table):
    replace_rows(table, INITIAL_ROWS)
    replace_rows(table, [], also_clear=[(1, 1), (1, 2)])
    assert content(table) == [(-1, 1, "a"), (2, 1, "e"), (500, 1, "f")]
    replace_rows(table, [], also_clear=[(500, 1)])
    replace_rows(table, [(1, 2, "back")])
    assert content(table) == [(-1, 1, "a"), (1, 2, "back"), (2, 1, "e")]


def test_interrupted_commit_preserves_existing_data(table, monkeypatch):
    replace_rows(table, INITIAL_ROWS)

    def fail_after_partial_write(spark, path, text):
        Path(path).write_text(text[: len(text) // 2])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("touchline.storage.pointer.write_note", fail_after_partial_write)
        replace_rows(table, [(1, 1, "lost")])
    assert content(table) == INITIAL_ROWS
    replace_rows(table, [(1, 1, "new")])
    assert content(table) == [(-1, 1, "a"), (1, 1, "new"), *INITIAL_ROWS[3:]]


def test_compacts_small_segments_without_rewriting_large_segment(table, monkeypatch):
    monkeypatch.setattr(tables, "MOST_SEGMENTS", 2)
    rng = Random(1)
    expected = {
        (season, gameweek): "first" for season in range(20) for gameweek in (1, 2)
    }
    replace_rows(table, [(*key, note) for key, note in expected.items()])
    (large_segment,) = table.segments()
    for step in range(4):
        updated_key, deleted_key = rng.sample([(1, 1), (1, 2), (2, 1), (3, 1)], 2)
        version = table.version()
        replace_rows(table, [(*updated_key, f"step {step}")], also_clear=[deleted_key])
        expected |= {updated_key: f"step {step}", deleted_key: None}
        assert values(table.seasons_written_after(version), "season_id") == [
            updated_key[:1]
        ]
    active_rows = sorted((*key, note) for key, note in expected.items() if note)
    assert content(table) == active_rows and table.segments()[:-1] == [large_segment]
    table.compact()
    assert content(table) == active_rows and [seg.rows for seg in table.segments()] == [
        len(active_rows)
    ]


@pytest.mark.parametrize(
    "lists, keys, shuffled", [(4, 6, False), (3, 6, True), (4, 5, True)]
)
def test_read_avoids_shuffle_when_replaced_keys_fit_broadcast_limits(
    table, monkeypatch, lists, keys, shuffled
):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", lists)
    monkeypatch.setattr(tables, "MOST_LISTED_KEYS", keys, raising=False)
    replace_rows(
        table,
        [*INITIAL_ROWS, (1, None, "g"), (2, None, "h"), (None, 1, "i"), (1, 3, "j")],
    )
    replace_rows(
        table,
        [(1, 1, "k"), (1, None, "l"), (None, 1, "m")],
        also_clear=[(1, 2), (2, 1)],
    )
    replace_rows(table, [(1, 1, "n"), (1, 1, "n")])
    assert "".join(note for (note,) in values(table.read(), "note")) == "afhjlmnn"
    assert ("SortMergeJoin" in explain_plan(table.read())) == shuffled


def test_reading_selected_seasons_prunes_partitions(table):
    replace_rows(table, INITIAL_ROWS)
    assert values(table.read(seasons=[-1, 2]), "note") == [("a",), ("e",)]
    pruned_df = table.read_near(
        table.spark.createDataFrame([(1, 2), (900, 2)], KEY_SCHEMA)
    )
    assert values(pruned_df, "note") == [("d",)]
    assert all("season_block=0" in path for path in pruned_df.inputFiles())


def test_failed_write_leaves_snapshot_unchanged(spark, tmp_path):
    snapshot = Snapshot(spark, str(tmp_path))
    snapshot.write(spark.range(2))
    with pytest.raises(PySparkException):
        snapshot.write(spark.range(5).where(assert_true(col("id") < 4).isNull()))
    assert values(snapshot.read(), "id") == [(0,), (1,)]


def test_detects_concurrent_write_conflict(spark, tmp_path):
    Pointer(spark, str(tmp_path)).write(1)
    with pytest.raises(RuntimeError, match="another job"):
        Pointer(spark, str(tmp_path)).write(1)


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
