"""Tests that the summary's wide rows are built and written without being shuffled."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import values
from tests.league import (
    MY_MANAGER_ID,
    matches,
    numbers,
    make_pick,
    player,
    roster,
    squad,
)
from tests.settings import disable_partition_coalescing
from tests.test_scaling import explain_plan
from touchline.operators.sheets import build_season_role_map
from touchline.plans.latest import update_latest
from touchline.plans.publish import publish
from touchline.plans.summary import rebuild_manager_summary, rebuild_summary
from touchline.sources.feeds import PICKS


def shuffles_opponents(df) -> bool:
    nodes = explain_plan(df, "formatted").split("\n\n")[1:]
    return any(") Exchange" in node and "team_to_play_1" in node for node in nodes)


@pytest.fixture
def landing(league):
    league.bootstrap(roster(player(1), player(2, team=2)))
    league.picks(MY_MANAGER_ID, 1, squad(1))
    for gameweek in (1, 2):
        league.live(gameweek, numbers({1: 3, 2: 5}))
        league.fixtures(gameweek + 1, matches((1, gameweek + 1)))
    with disable_partition_coalescing(league.spark):
        yield league.landing()


@pytest.fixture
def wide_writes(monkeypatch):
    """Record, for each write that includes opponent columns, whether they were shuffled."""
    shuffle_flags = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        if "team_to_play_1" in df.columns:
            shuffle_flags.append(shuffles_opponents(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return shuffle_flags


def test_summary_is_written_without_shuffling_wide_rows(
    landing, warehouse, wide_writes
):
    rebuild_summary(landing, warehouse)
    assert wide_writes == [False]
    assert values(
        warehouse.summary.read(), "gameweek", "id", "multiplier", "team_to_play_1"
    ) == [
        (1, 1, 1, "Birch"),
        (1, 2, None, "Alder"),
        (2, 1, None, "Cedar"),
        (2, 2, None, None),
    ]


def test_role_map_is_built_without_exploding_picks(league):
    league.picks(
        MY_MANAGER_ID,
        1,
        {
            "picks": [
                make_pick(5, 1),
                make_pick(None, 2),
                make_pick(6, 3, 2, True),
                make_pick(5, 4, 0),
            ]
        },
    )
    roles_df = build_season_role_map(league.landing().current(PICKS))
    assert "posexplode" not in explain_plan(roles_df)
    assert roles_df.first().roles == {
        1: {5: [(1, 1, 0, 0), (4, 0, 0, 0)], 6: [(3, 2, 1, 0)]}
    }


def test_publish_shuffles_only_when_seasons_are_fragmented(
    landing, warehouse, wide_writes
):
    for source, expect_shuffle in (
        (landing, False),
        (landing.for_gameweek_numbers([2]), True),
    ):
        rebuild_summary(source, warehouse)
        publish(warehouse)
        df = warehouse.spark.table(warehouse.season_table)
        assert (wide_writes[-1], len(df.inputFiles()), df.count()) == (
            expect_shuffle,
            1,
            4,
        )


def test_latest_gameweek_is_selected_without_shuffling_wide_rows(landing, warehouse):
    latest_df = update_latest(landing, warehouse)
    assert not shuffles_opponents(latest_df)
    assert values(latest_df, "gameweek", "id", "stored_gameweeks") == [
        (2, 1, 1),
        (2, 2, 1),
    ]


def test_large_season_is_built_and_written_in_tiles(
    league, warehouse, wide_writes, monkeypatch
):
    monkeypatch.setattr("touchline.operators.sheets.SQUADS_PER_TILE", 4)
    league.bootstrap(roster(player(1)))
    league.live(1, numbers({1: 3, 2: 5}))
    for manager in range(40):
        league.picks(manager, 1, squad(1, 2, 3))
    rebuild_manager_summary(league.landing(), warehouse)
    summary_df = warehouse.manager_summary.read()
    assert wide_writes == [False] and len(summary_df.inputFiles()) > 2
    expected = [
        (manager, *row) for manager in range(40) for row in ((3, "Alder"), (5, None))
    ]
    assert values(summary_df, "manager_id", "total_points", "team_name") == expected
