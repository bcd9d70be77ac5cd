"""Hand-calculated checks for the data quality reports. Malformed response bodies are synthetic."""

import pytest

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
from touchline.catalog import QUERIES


@pytest.fixture
def answer(spark, league):
    return lambda name, columns: values(
        QUERIES[name](spark, league.save()), *columns.split()
    )


def test_refetch_worklist_lists_only_required_requests_without_valid_response(
    league, answer
):
    league.live(1, numbers({1: 1}))
    league.live(2, {"elements": []})
    league.rows["live_responses"].append(league.live(3, "<html>"))
    for gameweek in (5, 6):
        league.live(gameweek, numbers({1: 1}))
    for event in (*range(1, 11), 12):
        league.fixtures(event, [] if event < 10 else None)
    league.picks(7, 1, {"detail": "no squad"})
    league.picks(7, 3, "")
    league.picks(7, 6, "")
    league.picks(7, 6, "{")
    league.live(1, "<html>", season=2)
    assert answer("refetch_worklist", "feed gameweek manager_id attempts") == [
        ("bootstrap", None, None, 0),
        ("fixtures", 10, None, 1),
        ("fixtures", 11, None, 0),
        ("live", 3, None, 1),
        ("live", 4, None, 0),
        ("picks", 5, 7, 0),
        ("picks", 6, 7, 2),
    ]


def test_gameweeks_with_written_status_match_summary(league, answer):
    league.bootstrap(roster(player(1)))
    for gameweek in (1, 2):
        league.live(gameweek, numbers({1: 1, None: 1}))
    league.fixtures(7, matches((1, 9)))
    league.live(3, {"elements": []})
    league.live(3, "<html>")
    league.picks(MY_MANAGER_ID, 4, squad(1))
    statuses = answer("gameweek_run_status", "gameweek status stat_lines has_squad")
    assert len(statuses) == 38 and statuses[:4] == [
        (1, "written", 1, False),
        (2, "unknown_opponent", 1, False),
        (3, "live_failed", 0, False),
        (4, "unplayed", 0, True),
    ]
    assert set(answer("gameweek_summary", "gameweek")) == {(1,)}


def test_key_audit_counts_duplicate_and_unknown_ids_in_current_responses(
    league, answer
):
    league.bootstrap(
        roster(player(1, team=8), player(1), player(1), teams=[(1, "A"), (1, "B")])
    )
    league.live(1, numbers({77: 0}))
    league.live(1, {"elements": numbers({9: 0, None: 0})["elements"] * 2})
    league.picks(7, 1, squad(9, 9, None, None))
    league.fixtures(1, matches((1, 6), (6, None)))
    assert answer("key_audit", "finding id occurrences") == [
        ("repeated_pick", 9, 1),
        ("repeated_player", 1, 2),
        ("repeated_stats", 9, 1),
        ("repeated_team", 1, 1),
        ("unknown_in_fixtures", 6, 2),
        ("unknown_in_picks", 9, 2),
        ("unknown_in_stats", 9, 1),
        ("unknown_team", 8, 1),
    ]


def test_stats_key_drift_counts_each_row_as_filled_blank_or_absent(league, answer):
    league.live(1, {"elements": [{"id": 1}, {"id": 1, "stats": {"hidden": 1}}]})
    league.live(2, numbers({1: 0}, Starts=False, threat=""))
    league.live(4, numbers({1: None, 2: 0}, threat="1"))
    league.live(5, numbers({1: 0}, threat="junk"))
    columns = "stat_key first_gameweek gameweeks lines_filled lines_blank lines_absent"
    assert answer("stats_key_drift", columns) == [
        ("Starts", 2, 1, 1, 0, 3),
        ("threat", 2, 2, 2, 1, 1),
        ("total_points", 2, 2, 2, 1, 1),
    ]


def test_squad_validation_returns_one_result_per_picks_request(league, answer):
    irregular = [
        make_pick(1, captain=True),
        make_pick(1, captain=True),
        make_pick(None, None, None),
    ]
    bodies = [
        "{",
        "null",
        {"picks": []},
        {"picks": [make_pick(1), None]},
        {"picks": irregular},
    ]
    for manager, body in enumerate(bodies):
        league.picks(manager, 1, body)
    assert answer("squad_validation", "manager_id verdict picks players captains") == [
        (0, "not_json", None, None, None),
        (1, "no_picks", None, None, None),
        (2, "empty", None, None, None),
        (3, "bad_pick", None, None, None),
        (4, "ok", 3, 1, 2),
    ]


def test_goal_reconciliation_uses_first_occurrence_of_each_match(league, answer):
    league.bootstrap(roster(*(player(n, team=n) for n in range(1, 5))))
    league.live(
        1, numbers(dict.fromkeys([1, 2, 3, 4, 9], 0), goals_scored=1, minutes=90)
    )
    league.live(2, numbers({1: 0}))
    first, duplicate, unfinished = matches((1, 2, 1, 2), (1, 2, 7, 7), (3, 5, 1))
    league.fixtures(
        1, [first | {"id": 1}, duplicate | {"id": 1}, unfinished, unfinished]
    )
    league.fixtures(3, [first])
    columns = "gameweek team_id matches match_goals player_goals minutes status"
    assert answer("goal_reconciliation", columns) == [
        (1, None, 0, 0, 1, 90, "no_team"),
        (1, 1, 1, 1, 1, 90, "ok"),
        (1, 2, 1, 2, 1, 90, "mismatch"),
        (1, 3, 2, 0, 1, 90, "unfinished"),
        (1, 4, 0, 0, 1, 90, "no_match"),
        (1, 5, 2, 0, 0, 0, "unfinished"),
        (2, 1, 0, 0, 0, 0, "no_fixtures"),
    ]
