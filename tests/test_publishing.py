"""Tests for the season table: failure safety, per-season and incremental loads, archive imports."""

from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.comparing import values
from tests.league import season_timestamp, matches, numbers, player, roster, squad
from tests.settings import settings
from touchline.environments import Environment
from touchline.plans import incremental
from touchline.plans.archive import import_archive
from touchline.plans.incremental import catch_up, read_published_with_runs
from touchline.plans.intake import REJECTED_RESPONSES
from touchline.plans.open_stats import store_open_lines
from touchline.plans.publish import publish, publish_changes, publish_drifted
from touchline.plans.refresh import refresh_seasons
from touchline.plans.summary import REFUSED_GAMEWEEKS, rebuild_summary
from touchline.storage.warehouse import Warehouse


def published(warehouse, *columns):
    return values(warehouse.spark.table(warehouse.season_table), *columns)


def files_by_season(warehouse):
    query = (
        f"SELECT DISTINCT season_id, _metadata.file_path FROM {warehouse.season_table}"
    )
    return dict(warehouse.spark.sql(query).collect())


def write(folder, relative_path, **columns):
    (folder / relative_path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), folder / relative_path)
    return str(folder)


@pytest.fixture
def two_seasons(league):
    league.season(2)
    for season in (1, 2):
        league.bootstrap(roster(player(1)), season=season)
        league.live(1, numbers({1: season}, shirt=season), season=season)
    return league


def test_refresh_processes_only_selected_seasons_and_gameweeks(two_seasons, warehouse):
    environment = Environment(warehouse.root, warehouse.database)
    refresh_seasons(two_seasons.landing(), environment)
    before = files_by_season(warehouse)
    two_seasons.live(1, numbers({1: 9}))
    two_seasons.bootstrap("<html>")
    for event in (1, 2, 6, 7):
        two_seasons.fixtures(event, "<html>")

    refresh_seasons(two_seasons.landing(), environment, seasons=[1], gameweeks=[1])
    after = files_by_season(warehouse)
    assert published(warehouse, "season_id", "total_points", "shirt") == [
        (1, 9, None),
        (2, 2, 2),
    ]
    assert after[1] != before[1] and after[2] == before[2]
    assert values(warehouse.read_report(REJECTED_RESPONSES), "feed", "gameweek") == [
        ("bootstrap", None),
        ("fixtures", 2),
        ("fixtures", 6),
    ]
    columns = warehouse.spark.catalog.listColumns(warehouse.season_table)
    assert [column.name for column in columns if column.isPartition] == ["season_id"]

    publish(warehouse)
    assert not set(files_by_season(warehouse).values()) & set(after.values())


def test_publish_handles_stat_type_and_name_drift_across_seasons(
    two_seasons, warehouse
):
    rebuild_summary(two_seasons.landing(), warehouse)
    publish_changes(warehouse)
    two_seasons.rows["live_responses"].clear()
    two_seasons.live(1, numbers({1: 1}, shirt="1b", Shirt=True))
    rebuild_summary(two_seasons.landing(), warehouse)
    publish_changes(warehouse)
    assert published(warehouse, "season_id", "Shirt", "shirt_") == [
        (1, True, "1b"),
        (2, None, "2"),
    ]


def test_wide_schema_has_a_column_for_every_stat(league, warehouse):
    stats = {f"stat_{i}": i for i in range(260)} | {"huge": 2**63 - 1}
    league.bootstrap(roster(player(1)))
    league.live(1, numbers({1: 0}, **stats, too_huge=2**63))
    rebuild_summary(league.landing(), warehouse)
    publish(warehouse)
    stats_df = store_open_lines(league.landing(), warehouse)
    for df in (stats_df, league.spark.table(warehouse.season_table)):
        assert df.select(*stats, "too_huge").first().asDict() == stats | {
            "too_huge": f"{2**63}"
        }


def test_incremental_load_stores_and_publishes_only_changes(
    two_seasons, warehouse, monkeypatch
):
    league = two_seasons
    for gameweek in (10, 20):
        league.live(gameweek, numbers({1: gameweek}))
    league.picks(1, 10, squad(1), at=1, landed=50)
    league.fixtures(21, matches((1, 9)), at=50)
    league.live(30, numbers({1: 30}), at=50)
    league.live(1, numbers({1: 2}, shirt=2), season=2, at=50)
    landing = league.landing()
    assert catch_up(landing, warehouse, cut=season_timestamp(50)) == 1
    before = files_by_season(warehouse)

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(incremental, "publish_changes", None)
        catch_up(landing, warehouse)
    assert files_by_season(warehouse) == before
    assert catch_up(landing, warehouse) == 2
    after = files_by_season(warehouse)
    segments = warehouse.summary.segments()
    assert catch_up(landing, warehouse) == 3

    columns = ("season_id", "gameweek", "multiplier", "stored_run", "published_run")
    assert values(read_published_with_runs(warehouse), *columns) == [
        (1, 1, None, 1, 2),
        (1, 10, 1, 2, 2),
        (1, 20, None, 1, 2),
        (1, 30, None, 2, 2),
        (2, 1, None, 1, 1),
    ]
    assert after[2] == before[2]
    assert (
        files_by_season(warehouse) == after and warehouse.summary.segments() == segments
    )
    assert set(values(warehouse.read_report(REFUSED_GAMEWEEKS), "gameweek")) == {(20,)}


def test_archive_seasons_are_isolated_and_load_independently(warehouse, tmp_path):
    archive = tmp_path / "5" / "old archive"
    for path in (
        "7/gw_summary/a.parquet",
        "7/gw_summary/9/gw_summary/b.parquet",
        "7/player_info/players.parquet",
        "season_id=8/gw_summary/a.parquet",
        "backup/gw_summary/a.parquet",
    ):
        root = write(
            archive, path, gameweek=[1], multiplier=[2.0], is_captain=[float("nan")]
        )
    for _ in range(2):
        import_archive(root, warehouse)
        columns = ("season_id", "multiplier", "is_captain")
        assert published(warehouse, *columns) == [
            (7, 2, None),
            (7, 2, None),
            (8, 2, None),
        ]
    before = files_by_season(warehouse)

    # Add a corrupt file to season 7 to verify that loading season 8 never reads it.
    (archive / "7/gw_summary/damaged.parquet").write_text("not Parquet")
    write(
        archive,
        "season_id=8/gw_summary/a.parquet",
        gameweek=[1],
        multiplier=[3.0],
        xp=[0.5],
    )
    for season in (8, 99):
        import_archive(root, warehouse, season)
    expected = [(7, 2, None), (7, 2, None), (8, 3, 0.5)]
    assert published(warehouse, "season_id", "multiplier", "xp") == expected
    assert files_by_season(warehouse)[7] == before[7]


@pytest.mark.parametrize("load", [import_archive, publish_drifted])
def test_failed_load_leaves_existing_rows_queryable(warehouse, tmp_path, load):
    path = "season_id=7/gw_summary/gameweek=3/a.parquet"
    load(write(tmp_path / "good", path, total_points=[2.0]), warehouse)
    with pytest.raises(PySparkException, match="should be whole"):
        load(write(tmp_path / "bad", path, total_points=[2.5]), warehouse)
    assert published(warehouse, "season_id", "gameweek", "total_points") == [(7, 3, 2)]


def test_publish_drifted_rejects_summary_store_path(two_seasons, warehouse):
    rebuild_summary(two_seasons.landing(), warehouse)
    with pytest.raises(ValueError, match="superseded rows"):
        publish_drifted(warehouse.summary.path, warehouse)


def test_large_load_writes_one_file_per_season(spark, warehouse):
    df = spark.range(0, 20_000, 1, 8).selectExpr(
        "id % 20 AS season_id", "xxhash64(id) AS id"
    )
    with settings(spark, adaptive_advisoryPartitionSizeInBytes="2k"):
        warehouse.published.replace_all(df)
    published_df = spark.table(warehouse.season_table)
    assert (len(published_df.inputFiles()), published_df.count()) == (20, 20_000)


def test_replacing_many_partitions_uses_few_catalog_calls(
    spark, warehouse, monkeypatch
):
    warehouse = Warehouse(spark, f"{warehouse.root}/a b", warehouse.database)
    table = warehouse.published
    table.replace_all(
        spark.range(40).selectExpr("nullif(id, 0) AS season_id", "1 AS load")
    )
    table.note_store_version(7)
    before = files_by_season(warehouse)
    with monkeypatch.context() as patch:
        patch.setattr(spark, "sql", sql_spy := Mock(wraps=spark.sql))
        table.replace_seasons(
            spark.range(2, 42).selectExpr("id AS season_id", "2 AS load", "id")
        )
    assert sql_spy.call_count < 20
    expected = [
        (None, 1, None),
        (1, 1, None),
        *((season, 2, season) for season in range(2, 42)),
    ]
    assert published(warehouse, "season_id", "load", "id") == expected
    assert files_by_season(warehouse)[1] == before[1] and table.store_version() == 7


def test_new_or_unchanged_seasons_skip_payload_comparison(
    two_seasons, warehouse, monkeypatch
):
    monkeypatch.delattr(incremental, "stale_since")
    assert [catch_up(two_seasons.landing(), warehouse) for _ in range(2)] == [1, 2]
    assert values(
        read_published_with_runs(warehouse), "total_points", "stored_run"
    ) == [(1, 1), (2, 1)]
