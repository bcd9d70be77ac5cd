"""Team report tests with hand-computed results for Alder (1), Birch (2) and Cedar (3)."""

import pytest

from tests.comparing import values
from tests.league import LeagueBuilder, matches, numbers, player, roster
from touchline.catalog import QUERIES


@pytest.fixture(scope="module")
def answer(spark, tmp_path_factory):
    league = LeagueBuilder(spark, tmp_path_factory.mktemp("teams"))
    league.bootstrap(roster(player(1), player(2, team=2), player(3, team=3)))
    league.fixtures(1, matches((1, 2, 3, 1)))
    league.fixtures(2, matches((3, 1, 0, 5), (1, 2)))
    league.fixtures(3, "<html>")
    league.fixtures(4, matches((3, None)))
    for gameweek in (1, 2):
        league.live(gameweek, numbers({1: 6, 2: gameweek, 3: None}, minutes=90))
    landing_dir = league.save()

    def run_query(name, columns, condition="true"):
        return values(
            QUERIES[name](spark, landing_dir).where(condition), *columns.split()
        )

    return run_query


def test_team_fixtures_has_symmetric_home_and_away_rows(answer):
    columns = "event seq venue team_id team_to_play goals_for goals_against"
    assert answer("team_fixtures", columns, "event <> 2") == [
        (1, 0, "away", 2, "Alder", 1, 3),
        (1, 0, "home", 1, "Birch", 3, 1),
        (4, 0, "home", 3, None, None, None),
    ]


def test_upcoming_opponents_orders_doubles_and_flags_incomplete_rows(answer):
    columns = "team_id team_to_play_1 team_to_play_2 complete"
    assert answer("upcoming_opponents", columns, "gameweek = 1") == [
        (1, "Cedar, Birch", None, True),
        (2, "Alder", None, True),
        (3, None, None, False),
    ]


def test_failed_response_is_classified_as_unknown_not_blank(answer):
    columns = "gameweek matches kind next_double next_blank"
    assert answer("double_blank_calendar", columns, "team_id = 1 AND gameweek < 6") == [
        (1, 1, "single", 2, 4),
        (2, 2, "double", None, 4),
        (3, None, "unknown", None, 4),
        (4, 0, "blank", None, None),
        (5, None, "unknown", None, None),
    ]


def test_points_conceded_excludes_double_and_blank_gameweeks(answer):
    assert answer(
        "points_conceded", "team_against_id venue gameweeks points mean_points"
    ) == [
        (1, "away", 2, 3, 1.5),
        (1, "home", 1, 0, 0.0),
        (2, "home", 1, 6, 6.0),
    ]


def test_fixture_difficulty_ignores_future_scores(answer):
    columns = (
        "team_id matches_ahead home_ahead rated opponent_scoring opponent_conceding"
    )
    assert answer("fixture_difficulty", columns, "gameweek = 1") == [
        (1, 2, 1, 1, 1.0, 3.0),
        (2, 1, 0, 1, 3.0, 1.0),
        (3, 2, 2, 1, 3.0, 1.0),
    ]


def test_league_table_deduplicates_matches_by_id(spark, league):
    win, draw = matches((1, 2, 2, 0), (2, 9, 1, 1))
    league.bootstrap(roster())
    league.fixtures(1, [win | {"id": 5}] * 2 + [draw] * 2)
    league.fixtures(2, [win | {"id": 5}])
    league.fixtures(3, [win | {"id": 5, "team_h_score": None}])
    table = QUERIES["league_table"](spark, league.save())
    assert values(
        table, "place", "team_name", "played", "wins", "goals_for", "points"
    ) == [
        (1, "Alder", 1, 1, 2, 3),
        (2, None, 2, 0, 2, 2),
        (3, "Birch", 3, 0, 2, 2),
        (4, "Cedar", 0, 0, 0, 0),
    ]
