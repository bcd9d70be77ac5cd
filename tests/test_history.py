"""Tests for change tracking between fetches, using hand-computed expected results."""

from pyspark.sql.functions import unix_seconds

from tests.comparing import values
from tests.league import season_timestamp, numbers, player, roster
from touchline.history.careers import player_history, price_changes, team_at_the_time
from touchline.history.corrections import fixture_reschedules, stat_corrections


def test_stat_corrections_compare_consecutive_valid_responses(spark, league):
    league.live(1, numbers({1: 2, 2: 5, 3: 1}, threat="7", influence=""))
    league.live(1, "<html>")
    second_response = league.live(
        1, numbers({1: 2, 2: None, 4: 0, None: 9}, threat="7.0", starts=1)
    )
    third_response = numbers({1: 3, 2: None, 4: 0}, threat="7")
    third_response["elements"][0]["stats"] |= {"bonus": 1}
    third_response["elements"].append({"id": 4, "stats": {"total_points": 8}})
    third_response = league.live(1, third_response)
    columns = (
        "fetch_id",
        "id",
        "kind",
        "changed_keys",
        "points_before",
        "points_after",
    )
    assert values(stat_corrections(spark, league.save()), *columns) == [
        (second_response["fetch_id"], 2, "changed", "total_points", 5, None),
        (second_response["fetch_id"], 3, "removed", None, 1, None),
        (second_response["fetch_id"], 4, "added", None, None, 0),
        (third_response["fetch_id"], 1, "changed", "bonus,total_points", 2, 3),
    ]


def test_player_versions_do_not_overlap_and_open_versions_match_current_players(
    spark, league
):
    league.bootstrap(
        roster(player(1), player(2, first=None), player(3), player(4)), at=1
    )
    league.bootstrap(
        roster(player(1, team=2), player(2, first=None, cost=55), player(2)), at=2
    )
    league.bootstrap({"detail": "busy"}, at=3)
    league.bootstrap(roster(player(1, team=2), player(2, first=None), player(3)), at=4)
    tables_dir = league.save()
    day_offset_cols = {
        name: (unix_seconds(name) - season_timestamp(0).timestamp()) / 86_400
        for name in ("valid_from", "valid_to")
    }
    history_df = player_history(spark, tables_dir).withColumns(day_offset_cols)
    assert values(history_df, "id", "version", "team_id", *day_offset_cols) == [
        (1, 1, 1, 1, 2),
        (1, 2, 2, 2, None),
        (2, 1, 1, 1, None),
        (3, 1, 1, 1, 2),
        (3, 2, 1, 4, None),
        (4, 1, 1, 1, 2),
    ]
    changes = values(
        price_changes(spark, tables_dir), "id", "cost_before", "cost_after"
    )
    assert changes == [(2, 50, 55), (2, 55, 50)]


def test_stat_line_uses_team_snapshot_as_of_first_recorded_time(spark, league):
    league.live(1, numbers({1: 1}), at=0)
    league.bootstrap(roster(player(1, team=3), player(2)), at=1)
    league.bootstrap(roster(player(1)), at=2)
    league.live(2, numbers({1: 0}), at=2)
    league.bootstrap(roster(player(1, team=2), player(2)), at=3)
    league.live(2, numbers({1: 4, 2: None, 9: 1}), at=4)
    columns = ("gameweek", "id", "team_then", "team_now", "moved", "total_points")
    assert values(team_at_the_time(spark, league.save()), *columns) == [
        (1, 1, None, 2, False, 1),
        (2, 1, 1, 2, True, 4),
        (2, 2, None, 1, False, None),
        (2, 9, None, None, False, 1),
    ]


def test_reschedules_include_moved_and_dropped_but_not_restored_matches(spark, league):
    moved, dropped, restored, missing_id = (
        {"id": n, "team_h": n} for n in (1, 2, 3, None)
    )
    league.fixtures(5, [moved, dropped, restored, missing_id])
    league.fixtures(9, [moved | {"team_h": 7}, restored])
    league.fixtures(5, [restored])
    columns = (
        "match_id",
        "team_h",
        "first_event",
        "event_now",
        "gameweeks_moved",
        "events_seen",
    )
    assert values(fixture_reschedules(spark, league.save()), *columns) == [
        (1, 1, 5, 9, 4, 2),
        (2, 2, 5, None, None, 1),
    ]
