"""Tests for jobs run against an existing warehouse: updates, data preservation and idempotency."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, values
from tests.league import season_timestamp, matches, numbers, player, roster, squad
from touchline.environments import Environment, load_environment
from touchline.plans import refresh
from touchline.plans.backfill import REJECTED_KEYS, run_backfill
from touchline.plans.compaction import compact
from touchline.plans.latest import update_latest
from touchline.plans.open_stats import CLASHING_KEYS, store_open_lines
from touchline.plans.picks_store import merge_picks, read_stored_picks
from touchline.plans.quarantine import quarantine_responses
from touchline.plans.refresh import refresh_seasons
from touchline.plans.summary import rebuild_summary
from touchline.quality.worklists import build_cutoffs_at, stale_since
from touchline.sources.feeds import FEEDS, LIVE
from touchline.sources.landing import Landing


@pytest.fixture
def environment(warehouse):
    return Environment(warehouse.root, warehouse.database)


def add_live_gameweeks(league, *gameweeks, season=1, points=1):
    league.bootstrap(roster(player(1)), season=season)
    for gameweek in gameweeks:
        league.live(gameweek, numbers({1: points}), season=season)


def test_backfill_overwrites_only_valid_requested_gameweeks(league, warehouse):
    add_live_gameweeks(league, 1, 2, 20)
    league.live(1, numbers({1: 1, 2: 1}))
    rebuild_summary(league.landing(), warehouse)

    add_live_gameweeks(league, 1, 2, 3, 20, points=9)
    league.bootstrap(roster(player(1, team=2)))
    league.fixtures(21, matches((1, 9)))
    for key in ("1", "1", "3", "4", "20", "02", None):
        league.backfill(key)
    landing = league.landing()
    for _ in range(2):
        run_backfill(landing, warehouse, landing.table("backfill_requests"))
        assert values(
            warehouse.summary.read(), "gameweek", "total_points", "team_name"
        ) == [
            (1, 9, "Birch"),
            (2, 1, "Alder"),
            (3, 9, "Birch"),
            (20, 1, "Alder"),
        ]
    assert set(values(warehouse.read_report(REJECTED_KEYS), "gameweek_key")) == {
        (None,),
        ("02",),
    }


def test_incremental_update_adds_only_latest_gameweek(league, warehouse):
    add_live_gameweeks(league, 1)
    rebuild_summary(league.landing(), warehouse)
    add_live_gameweeks(league, 1, 2, 3, points=9)
    league.live(4, {"elements": []})
    add_live_gameweeks(league, 1, 30, season=2)
    league.fixtures(31, matches((1, None)), season=2)

    for _ in range(2):
        latest_df = update_latest(league.landing(), warehouse)
        assert values(latest_df, "season_id", "gameweek", "stored_gameweeks") == [
            (1, 3, 2)
        ]
    published_df = warehouse.spark.table(warehouse.season_table)
    assert values(published_df, "gameweek", "total_points") == [(1, 1), (3, 9)]


def test_refresh_stops_on_failure_and_resumes_from_failed_stage(
    league, environment, monkeypatch
):
    def failing_stage(landing, warehouse):
        raise OSError

    add_live_gameweeks(league, 1)
    landing = league.landing()
    warehouse = environment.warehouse(league.spark)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(refresh.STAGES, "summary", failing_stage)
        refresh_seasons(landing, environment, run_id="monday")
    assert not league.spark.catalog.databaseExists(warehouse.database)

    assert refresh_seasons(landing, environment, run_id="monday") == [
        "summary",
        "publish",
    ]
    assert refresh_seasons(landing, environment, run_id="monday") == []
    assert league.spark.table(warehouse.season_table).count() == 1
    with pytest.raises(ValueError, match="another choice"):
        refresh_seasons(landing, environment, gameweeks=[2], run_id="monday")


def test_refreshing_new_season_preserves_existing_season(league, environment):
    league.season(2)
    for season in (1, 2, 3):
        add_live_gameweeks(league, 1, 2, season=season)
    refresh_seasons(league.landing(), environment, seasons=[1])
    refresh_seasons(league.landing(), environment, seasons=[2, 3], gameweeks=[2])
    published_df = league.spark.table(environment.warehouse(league.spark).season_table)
    assert values(published_df, "season_id", "gameweek") == [(1, 1), (1, 2), (2, 2)]


@pytest.mark.parametrize("wrong", [{"gameweeks": [39]}, {"stop_after": "lunch"}])
def test_refresh_rejects_unknown_gameweeks_and_stages(league, environment, wrong):
    with pytest.raises(ValueError, match="no such"):
        refresh_seasons(league.landing(), environment, **wrong)


@pytest.mark.parametrize(
    "root, database", [("/a/", "two"), ("/a/b", "two"), ("/b", "ONE")]
)
def test_environments_must_not_share_storage(tmp_path, root, database):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        '[development]\nroot = "/a"\ndatabase = "one"\n'
        f'[production]\nroot = "{root}"\ndatabase = "{database}"\n'
    )
    with pytest.raises(ValueError, match="must not share"):
        load_environment(settings_path)


def test_merge_picks_applies_upserts_and_deletes_and_ignores_stale_responses(
    league, warehouse
):
    (
        unchanged_id,
        replaced_id,
        deleted_id,
        inserted_id,
        already_deleted_id,
        restored_id,
    ) = range(6)
    for manager_id in (unchanged_id, replaced_id, deleted_id):
        league.picks(manager_id, 1, squad(1, 2), at=5)
    for manager_id in (already_deleted_id, restored_id):
        league.picks(manager_id, 1, {"detail": "gone"}, at=5)
    merge_picks(league.landing(), warehouse)

    league.rows["picks_responses"].clear()
    for manager_id in (unchanged_id, already_deleted_id):
        league.picks(manager_id, 1, squad(8), at=1, landed=20)
    for manager_id in (replaced_id, inserted_id, restored_id):
        league.picks(manager_id, 1, squad(3), at=20)
    league.picks(deleted_id, 1, "null", at=20)
    league.picks(unchanged_id, 1, "<html>", at=20)
    for _ in range(2):
        merge_picks(league.landing(), warehouse)
        assert values(
            read_stored_picks(warehouse, since=season_timestamp(10)),
            "manager_id",
            "id",
            "outcome",
        ) == [
            (unchanged_id, 1, "kept"),
            (unchanged_id, 2, "kept"),
            (replaced_id, 3, "replaced"),
            (inserted_id, 3, "inserted"),
            (restored_id, 3, "inserted"),
        ]


def test_merge_picks_writes_only_changed_row_and_its_key(league, warehouse):
    for manager_id in range(1000):
        league.picks(manager_id, 1, squad(1))
    merge_picks(league.landing(), warehouse)
    league.picks(5, 1, squad(2))
    merge_picks(league.landing(), warehouse)
    parquet_files = Path(warehouse.root, "picks").rglob("*.parquet")
    assert sum(pq.read_metadata(path).num_rows for path in parquet_files) == 1000 + 2


def test_quarantine_deduplicates_malformed_responses(league, warehouse):
    truncated_response = league.live(1, '{"elements":\n [', at=1)
    league.rows[LIVE.table].append(truncated_response)
    league.live(1, numbers({1: 1}), at=2)
    league.live(2, {"elements": []})
    quarantined_df = quarantine_responses(league.landing(), warehouse)
    assert values(quarantined_df, "reason", "recovered") == [("not_json", True)]

    league.live(1, "null", at=3)
    quarantine_responses(league.landing(), warehouse)
    assert values(warehouse.quarantine.read(), "reason", "body") == [
        ("not_json", truncated_response["body"]),
        ("wrong_shape", "null"),
    ]


def test_compaction_copies_current_responses_unchanged(league, tmp_path):
    add_live_gameweeks(league, 1, 1, 2)
    league.rows[LIVE.table] *= 2
    league.live(2, "<html>")
    source_dir = league.save()
    target_dir = str(tmp_path / "compact")
    landing = Landing.of(league.spark, source_dir)

    counts_df = compact(landing, target_dir).where(col("feed") == "live")
    assert values(counts_df, *counts_df.columns[2:]) == [(7, 3, 1, 1, 2)]
    compacted_landing = Landing.of(league.spark, target_dir)
    current_ids = [row["fetch_id"] for row in league.rows[LIVE.table][1:3]]
    expected_df = (
        landing.responses(LIVE).where(col("fetch_id").isin(current_ids)).distinct()
    )
    assert_same_rows(compacted_landing.responses(LIVE), expected_df)
    for feed in FEEDS:
        written_df = league.spark.read.parquet(f"{target_dir}/{feed.table}.parquet")
        assert written_df.schema == landing.responses(feed).schema
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        compact(landing, source_dir)


def test_undeclared_stats_are_stored_as_separate_columns(league, warehouse):
    league.live(1, numbers({1: 0}, starts=1, id=50, Minutes="x"))
    league.live(2, numbers({1: 0}, **{"Starts": True, "km.run": "9.1"}))
    stored_df = store_open_lines(league.landing(), warehouse)
    assert values(
        stored_df, "gameweek", "id", "Starts", "starts_", "Minutes_", "km_run"
    ) == [
        (1, 1, None, 1, "x", None),
        (2, 1, True, None, None, "9.1"),
    ]
    assert values(warehouse.read_report(CLASHING_KEYS), "stat_key", "lines") == [
        ("id", 1)
    ]


def test_season_table_schema_evolves_to_include_new_stats(league, environment):
    add_live_gameweeks(league, 1)
    refresh_seasons(league.landing(), environment)
    league.live(2, numbers({1: 0}, starts=1, shirt="07", position="left"))
    league.live(3, numbers({1: 0}, starts=None, shirt="8"))
    refresh_seasons(league.landing(), environment, gameweeks=[2, 3])
    published_df = league.spark.table(environment.warehouse(league.spark).season_table)
    assert values(
        published_df, "gameweek", "starts", "shirt", "position", "position_"
    ) == [
        (1, None, None, 3, None),
        (2, 1, "07", 3, "left"),
        (3, None, "8", 3, None),
    ]


def test_gameweek_is_stale_only_when_response_body_changes(league):
    add_live_gameweeks(league, 1, 2, 10)
    league.bootstrap(roster(player(1, cost=99)), at=20)
    league.live(1, numbers({1: 1}), at=20)
    league.live(2, numbers({1: 5}), at=20)
    league.fixtures(15, [], at=20)
    landing = league.landing()
    stale_df = stale_since(landing, build_cutoffs_at(landing, season_timestamp(10)))
    assert values(
        stale_df, "gameweek", "live_changed", "fixtures_changed", "players_changed"
    ) == [
        (2, True, False, False),
        (10, False, True, False),
    ]
