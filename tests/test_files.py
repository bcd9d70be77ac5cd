"""Tests for reading raw response files and Parquet with schema drift. Corrupt files are synthetic."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.comparing import assert_same_rows, values
from tests.league import matches, numbers, player, roster, squad
from tests.messy import populate_messy_data
from touchline.plans.intake import REJECTED_RESPONSES
from touchline.plans.publish import publish_drifted
from touchline.plans.summary import rebuild_summary
from touchline.sources.feeds import FEEDS, PICKS
from touchline.sources.files import landing_from_files, read_landed_files, write_bundles


def test_bundles_round_trip_all_responses(spark, league, tmp_path):
    landing = populate_messy_data(league, seed=1).landing()
    output_dir = str(tmp_path / "files")
    for feed in FEEDS:
        write_bundles(landing.responses(feed), output_dir, feed)
        assert_same_rows(
            read_landed_files(spark, output_dir, feed), landing.responses(feed)
        )


def test_bundles_compress_response_bodies(league, tmp_path):
    responses = [
        league.picks(manager_id, 1, squad(*range(manager_id, manager_id + 15)))
        for manager_id in range(99)
    ]
    write_bundles(league.landing().responses(PICKS), str(tmp_path / "files"), PICKS)
    stored_bytes = sum(
        path.stat().st_size for path in (tmp_path / "files").rglob("part-*")
    )
    assert 0 < stored_bytes < sum(len(row["body"]) for row in responses) / 5


def test_builds_summary_from_individual_response_files(league, warehouse, tmp_path):
    bodies_by_path = {
        "bootstrap/season_id=1/response.json": roster(player(1, first="Åsa")),
        "fixtures/season_id=1/event=2/response.json": matches((3, 1), (1, 2)),
        "picks/season_id=1/manager_id=1/gameweek=1/response.json": squad(1),
        "live/season_id=1/gameweek=1/20220802T100000.5Z_7.json": numbers(
            {1: 8}, gameweek=9
        ),
        "live/season_id=1/gameweek=1/20220802T100000Z_8.json": numbers({1: 0}),
        "live/season_id=1/gameweek=2/b.json": numbers({1: 0}),
        "live/season_id=1/gameweek=2/a.json": numbers({1: 3}),
        "live/season_id=1/gameweek=3/response.json": {"detail": "busy"},
        "live/season_id=1/gameweek=gw4/response.json": numbers({1: 0}),
        "live/bundles/damaged.json": "no envelope",
    }
    for mtime, (name, body) in enumerate(bodies_by_path.items(), start=1):
        path = tmp_path / "files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(json.dumps(body, indent=2))
        os.utime(path, (mtime, mtime))
    for name in ("empty.json", "_SUCCESS"):
        (tmp_path / "files/live/season_id=1/gameweek=2" / name).touch()

    rebuild_summary(
        landing_from_files(league.landing(), str(tmp_path / "files")), warehouse
    )

    columns = ("gameweek", "total_points", "first_name", "multiplier", "team_to_play_1")
    assert values(warehouse.summary.read(), *columns) == [
        (1, 8, "Åsa", 1, "Cedar, Birch"),
        (2, 3, "Åsa", None, None),
    ]
    assert values(warehouse.read_report(REJECTED_RESPONSES), "gameweek", "reason") == [
        (None, "not_json"),
        (None, "not_json"),
        (2, "not_json"),
        (3, "wrong_shape"),
    ]


def write_files(output_dir, *tables):
    for i, columns in enumerate(tables):
        (output_dir / f"batch {i % 2}").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table(columns), output_dir / f"batch {i % 2}" / f"{i}.parquet"
        )
    return str(output_dir)


def test_publish_merges_drifted_schemas(warehouse, tmp_path):
    source_dir = write_files(
        tmp_path / "old",
        {
            "id": [1, 2],
            "total_points": [3.0, float("nan")],
            "influence": [7, 8],
            "xp": [1, 2],
        },
        {"total_points": [2**53 + 1], "id": [3], "influence": [0.5], "starts": [True]},
        {"id": [4.0], "xp": [0.25]},
    )
    publish_drifted(source_dir, warehouse)
    published_df = warehouse.spark.table(warehouse.season_table)
    assert published_df.schema.simpleString() == (
        "struct<id:bigint,total_points:bigint,influence:double,starts:boolean,xp:double>"
    )
    assert values(published_df, *published_df.columns) == [
        (1, 3, 7.0, None, 1.0),
        (2, None, 8.0, None, 2.0),
        (3, 2**53 + 1, 0.5, True, None),
        (4, None, None, None, 0.25),
    ]


def test_publish_preserves_partition_columns(warehouse, tmp_path):
    write_files(tmp_path / "old/season_id=7/gameweek=3/kind=a [b]", {"id": [1]})
    write_files(
        tmp_path / "old/season_id=8", {"id": [2]}, {"id": [3], "season_id": [9]}
    )
    publish_drifted(str(tmp_path / "old"), warehouse)
    published_df = warehouse.spark.table(warehouse.season_table)
    assert values(published_df, "id", "season_id", "gameweek", "kind") == [
        (1, 7, 3, "a [b]"),
        (2, 8, None, None),
        (3, 9, None, None),
    ]


def test_publish_fails_on_lossy_integer_cast(warehouse, tmp_path):
    with pytest.raises(PySparkException, match="should be whole"):
        publish_drifted(
            write_files(tmp_path / "old", {"total_points": [2.5]}), warehouse
        )
