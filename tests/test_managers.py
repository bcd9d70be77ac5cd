"""Tests for scores, ranks, transfers and ownership against a small hand-calculated season.

Gameweeks 1, 2 and 4 are played. Players 1, 2 and 3 score 5, 3, 1, then 0, 6, null, then 2, -1, 4.
"""

import pytest
from pyspark.sql.functions import col

from tests.comparing import values
from tests.league import LeagueBuilder, numbers, make_pick, player, roster, squad
from touchline.catalog import QUERIES
from touchline.sources.feeds import LIVE, PICKS


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory):
    league = LeagueBuilder(spark, tmp_path_factory.mktemp("managers"))
    league.bootstrap(roster(player(1), player(2), player(3)))
    for gameweek, points in {1: (5, 3, 1), 2: (0, 6, None), 4: (2, -1, 4)}.items():
        league.live(gameweek, numbers(dict(enumerate(points, start=1)), minutes=90))
    league.picks(
        1,
        1,
        {
            "picks": [
                make_pick(2, multiplier=2, captain=True),
                make_pick(1, multiplier=0),
            ]
        },
    )
    league.picks(
        1, 2, {"picks": [make_pick(2, multiplier=2, captain=True), make_pick(3)]}
    )
    league.picks(1, 3, squad(2, 3))
    league.picks(2, 1, squad(1, 3, None))
    league.picks(2, 2, {"detail": "gone"})
    league.picks(2, 4, squad(3, 3, 9))
    league.picks(3, 2, {"picks": [make_pick(2), make_pick(1, multiplier=None)]})
    for league_id, manager in [(7, 1), (7, 2), (7, 2), (7, 5), (7, None), (8, 2)]:
        league.member(league_id, manager)
    return league.landing()


@pytest.fixture
def answer(spark, season):
    return lambda name, columns: values(QUERIES[name](spark, season), *columns.split())


def test_manager_gameweek_scores(answer):
    columns = "manager_id gameweek score captain_score bench_points no_shows"
    assert answer("manager_gameweek_scores", columns) == [
        (1, 1, 6, 6, 5, 0),
        (1, 2, 12, 12, 0, 0),
        (2, 1, 6, 0, 0, 1),
        (2, 4, 8, 0, 0, 1),
        (3, 2, 6, 0, 0, 0),
    ]


def test_ranks_allow_ties_carry_totals_forward_and_ignore_future_gameweeks(
    spark, season
):
    columns = (
        "gameweek",
        "manager_id",
        "total",
        "overall_rank",
        "movement",
        "managers",
    )
    expected = [
        (1, 1, 6, 1, None, 2),
        (1, 2, 6, 1, None, 2),
        (2, 1, 18, 1, 0, 3),
        (2, 2, 6, 2, -1, 3),
        (2, 3, 6, 2, None, 3),
        (4, 1, 18, 1, 0, 3),
        (4, 2, 14, 2, 0, 3),
        (4, 3, 6, 3, -1, 3),
    ]
    ranks_query = QUERIES["manager_overall_ranks"]
    assert values(ranks_query(spark, season), *columns) == expected
    partial_season = season.where(col("gameweek") <= 2, LIVE, PICKS)
    assert values(ranks_query(spark, partial_season), *columns) == expected[:5]


def test_standings_list_every_member_with_consistent_totals_across_leagues(answer):
    columns = "league_id gameweek manager_id score total league_rank behind"
    assert answer("mini_league_standings", columns) == [
        (7, 1, 1, 6, 6, 1, 0),
        (7, 1, 2, 6, 6, 1, 0),
        (7, 1, 5, 0, 0, 3, 6),
        (7, 2, 1, 12, 18, 1, 0),
        (7, 2, 2, 0, 6, 2, 12),
        (7, 2, 5, 0, 0, 3, 18),
        (7, 4, 1, 0, 18, 1, 0),
        (7, 4, 2, 8, 14, 2, 4),
        (7, 4, 5, 0, 0, 3, 18),
        (8, 1, 2, 6, 6, 1, 0),
        (8, 2, 2, 0, 6, 1, 0),
        (8, 4, 2, 8, 14, 1, 0),
    ]


def test_mini_league_leader_gap(answer):
    columns = "league_id manager_id leader_id behind shared leader_only member_only"
    assert answer("mini_league_leader_gap", columns) == [(7, 2, 1, 4, 1, "2", "9")]


def test_captain_regret(answer):
    columns = "manager_id gameweeks captain_points best_points regret best_calls worst_gameweek"
    assert answer("captain_regret", columns) == [(1, 2, 9, 11, 2, 1, 1)]


def test_my_squad_performance_against_other_managers(answer):
    columns = "gameweek score running_score field_size field_mean field_best beaten_by"
    expected = [(1, 6, 6, 1, 6.0, 6, 0), (2, 12, 18, 1, 6.0, 6, 0)]
    assert answer("my_squad_performance", columns) == expected


def test_transfers_capture_changes_between_successive_squads(answer):
    assert answer(
        "squad_transfers", "manager_id previous_gameweek gameweek direction id"
    ) == [
        (1, 1, 2, "in", 3),
        (1, 1, 2, "out", 1),
        (2, 1, 4, "in", 9),
        (2, 1, 4, "out", 1),
    ]


def test_transfer_payoff(answer):
    columns = (
        "manager_id gameweek players_in points_in points_out gain gameweeks_judged"
    )
    assert answer("transfer_payoff", columns) == [
        (1, 2, 1, 4, 2, 2, 2),
        (2, 4, 1, 0, 2, -2, 1),
    ]


def test_holding_spell_points_reconcile_with_squad_scores(answer):
    columns = "manager_id id first_gameweek last_gameweek squads earned still_held"
    spells = answer("holding_spells", columns)
    assert spells == [
        (1, 1, 1, 1, 1, 0, False),
        (1, 2, 1, 3, 3, 18, True),
        (1, 3, 2, 3, 2, 0, True),
        (2, 1, 1, 1, 1, 5, False),
        (2, 3, 1, 4, 2, 9, True),
        (2, 9, 4, 4, 1, 0, True),
        (3, 1, 2, 2, 1, 0, True),
        (3, 2, 2, 2, 1, 6, True),
    ]
    assert sum(spell[5] for spell in spells) == 18 + 14 + 6


def test_ownership_counts_distinct_squads_and_sums_all_multipliers(answer):
    columns = (
        "gameweek id squads owners starters captains ownership effective_ownership"
    )
    assert answer("player_ownership", columns) == [
        (1, 1, 2, 2, 1, 0, 1.0, 0.5),
        (1, 2, 2, 1, 1, 1, 0.5, 1.0),
        (1, 3, 2, 1, 1, 0, 0.5, 0.5),
        (2, 1, 2, 1, 0, 0, 0.5, 0.0),
        (2, 2, 2, 2, 2, 1, 1.0, 1.5),
        (2, 3, 2, 1, 1, 0, 0.5, 0.5),
        (3, 2, 1, 1, 1, 0, 1.0, 1.0),
        (3, 3, 1, 1, 1, 0, 1.0, 1.0),
        (4, 3, 1, 1, 1, 0, 1.0, 2.0),
        (4, 9, 1, 1, 1, 0, 1.0, 1.0),
    ]


def test_net_transfers_ignore_new_managers_and_gameweek_gaps(answer):
    assert answer(
        "player_net_transfers", "gameweek id bought sold kept net previous_points"
    ) == [
        (2, 1, 0, 1, 0, -1, 5),
        (2, 2, 0, 0, 1, 0, 3),
        (2, 3, 1, 0, 0, 1, 1),
        (3, 2, 0, 0, 1, 0, 6),
        (3, 3, 0, 0, 1, 0, 0),
    ]


def test_top_manager_selection_excludes_current_gameweek_points(answer):
    columns = "gameweek id top_squads rest_squads top_share rest_share"
    assert answer("top_manager_ownership", columns)[:5] == [
        (1, 1, 2, 0, 1.0, None),
        (1, 2, 2, 0, 0.5, None),
        (1, 3, 2, 0, 0.5, None),
        (2, 2, 1, 1, 1.0, 1.0),
        (2, 3, 1, 1, 1.0, 0.0),
    ]


def test_cohorts_start_fully_active(answer):
    assert answer(
        "manager_activity_cohorts", "cohort gameweek cohort_size with_squad active"
    ) == [
        (1, 1, 2, 2, 2),
        (1, 2, 2, 1, 1),
        (1, 3, 2, 1, 1),
        (1, 4, 2, 1, 1),
        (2, 2, 1, 1, 1),
        (2, 3, 1, 0, 0),
        (2, 4, 1, 0, 0),
    ]


def test_differentials_are_in_form_and_unowned(answer):
    expected = [(4, 1, 2, 8, 0), (4, 2, 1, 7, 0)]
    assert answer("differential_players", "gameweek place id form owners") == expected


def test_co_owned_pairs_require_at_least_twenty_squads(spark, league):
    for gameweek in range(1, 21):
        league.picks(
            gameweek % 2, gameweek, squad(1, 2, 2, None, *[3] * (gameweek > 1))
        )
    for gameweek in range(1, 6):
        league.picks(5, gameweek, squad(1 if gameweek > 1 else 4))
    pairs = QUERIES["co_owned_pairs"](spark, league.save())
    assert values(pairs, *pairs.columns[1:]) == [
        (1, 2, 20, 2, 24, 20, pytest.approx(25 / 24))
    ]
