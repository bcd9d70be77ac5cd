"""Tests for player reports and transfer advice against hand-calculated results."""

from random import Random

import pytest

from tests.comparing import values
from tests.league import matches, numbers, player, roster, squad
from tests.settings import disable_partition_coalescing
from touchline.catalog import QUERIES


@pytest.fixture
def answer(spark, league):
    return lambda name, columns: values(
        QUERIES[name](spark, league.save()), *columns.split()
    )


def test_form_window_uses_gameweek_range_instead_of_row_count(league, answer):
    for gameweek, points, ict in [
        (1, 4, "2"),
        (2, None, ""),
        (5, 1, "4"),
        (7, 2, None),
    ]:
        league.live(gameweek, numbers({1: points}, minutes=10, ict_index=ict))
    columns = "gameweek points window_lines form_points form_minutes form_ict trend season_points"
    assert answer("player_form", columns) == [
        (1, 4, 1, 4, 10, 2.0, 4, 4),
        (2, 0, 2, 4, 20, 2.0, 4, 4),
        (5, 1, 3, 5, 30, 3.0, 5, 5),
        (7, 2, 2, 3, 20, 4.0, -1, 7),
    ]


def test_leaderboard_breaks_ties_by_ict_index_then_id(league, answer):
    league.bootstrap(roster(*map(player, range(1, 9))))
    entries = numbers({1: 2, 2: 2, 3: None, 4: -1, 99: 50}, minutes=1)["elements"]
    entries += numbers({5: 2, 6: 3}, minutes=1, ict_index="0.1")["elements"]
    league.live(1, {"elements": entries + numbers({7: 9}, minutes=0)["elements"]})
    assert answer("gameweek_top_players", "place id") == [
        (1, 6),
        (2, 5),
        (3, 1),
        (4, 2),
        (5, 3),
    ]


def test_team_of_the_week_has_valid_formation(league, answer):
    points = (
        {10: 20, 11: 19}
        | dict.fromkeys(range(20, 25), 0)
        | dict.fromkeys(range(30, 36), 5)
    )
    points |= dict.fromkeys(range(40, 44), 9) | {24: None, 99: 50}
    league.bootstrap(roster(*(player(n, position=n // 10) for n in points)))
    league.live(1, numbers(points))
    league.live(2, numbers({n: 1 for n in points if n >= 20}))
    lineup = (10, 20, 21, 22, 30, 31, 32, 33, 40, 41, 42)
    assert answer("team_of_the_week", "gameweek id eleven_points") == [
        (1, n, 67) for n in lineup
    ]


def test_transfer_candidates_cost_no_more_have_better_form_and_are_unowned(
    league, answer
):
    players = [
        player(1),
        player(2),
        player(3, cost=51),
        player(4, position=2),
        player(5),
    ]
    league.bootstrap(
        roster(*players, player(6, cost=45), player(7, team=2), player(8), player(9))
    )
    league.live(1, numbers({5: 99}))
    league.live(6, numbers({1: 2, 2: 9, 3: 9, 4: 9, 5: 2, 6: 4, 7: 4, 8: 4, 9: 4}))
    league.fixtures(11, matches((2, 3), (3, 2)))
    league.fixtures(12, matches((1, 3)))
    league.picks(7, 6, squad(1, 2, 99))
    league.picks(7, 8, squad(5))
    columns = "gameweek out_id place in_id out_form in_form matches_ahead cost_saved"
    assert answer("transfer_candidates", columns) == [
        (6, 1, 1, 7, 2, 4, 2, 0),
        (6, 1, 2, 6, 2, 4, 0, 5),
        (6, 1, 3, 8, 2, 4, 0, 0),
    ]


@pytest.mark.parametrize("constant", ["metrics", "points"])
def test_correlation_is_null_for_constant_column_across_partitions(
    spark, league, answer, constant
):
    rng = Random(1)
    fixed = {"ict_index": "7", "threat": "0.1", "influence": "3.3", "creativity": "0.7"}
    for season in range(11):
        league.bootstrap(
            roster(*(player(n, position=1 + n % 4) for n in range(21))), season=season
        )
        for gameweek in range(1, 6):
            points = {
                n: 7 if constant == "points" else rng.randrange(9) for n in range(21)
            }
            metrics = (
                fixed
                if constant == "metrics"
                else {m: f"{rng.random():f}" for m in fixed}
            )
            league.live(gameweek, numbers(points, minutes=90, **metrics), season=season)
    with disable_partition_coalescing(spark):
        rows = answer("metric_correlations", "pairs correlation")
    assert [correlation for pairs, correlation in rows if pairs] == [None] * 16


def test_correlations_pair_only_consecutive_gameweeks(league, answer):
    league.bootstrap(roster(player(1)))
    stats = [(1, 0, "1"), (2, 8, "2"), (3, 6, "3"), (4, 4, "9"), (6, 50, "")]
    for gameweek, points, threat in stats:
        league.live(gameweek, numbers({1: points}, minutes=1, threat=threat))
    assert answer("metric_correlations", "pairs correlation")[-1] == (
        3,
        pytest.approx(-1),
    )
