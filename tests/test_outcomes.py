"""Hand-calculated and brute-force checks for automatic substitutions and win probabilities."""

from collections import defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.comparing import run_query, values
from tests.league import numbers, make_pick, player, roster, get_sample_data_dir, squad
from touchline.operators.contests import RemainingPointsDistribution
from touchline.reports.leagues.chances import mini_league_win_chances
from touchline.reports.managers.substitutions import automatic_substitutions

SUBSTITUTION_COLUMNS = (
    "manager_id",
    "score",
    "final_score",
    "vice_promoted",
    "ids_in",
    "ids_out",
)


def simulate_substitutions(picks, positions, points):
    """Apply the substitution rules sequentially. Only players in `points` count as playing."""
    picks = sorted(
        map(dict, picks), key=lambda p: (p["position"] is None, p["position"] or 0)
    )

    def compute_score():
        return sum((p["multiplier"] or 0) * points.get(p["element"], 0) for p in picks)

    def get_starters():
        return [p for p in picks if (p["multiplier"] or 0) > 0]

    def swap_multipliers(pick_a, pick_b):
        pick_a["multiplier"], pick_b["multiplier"] = (
            pick_b["multiplier"],
            pick_a["multiplier"],
        )

    def can_substitute(pos_in, pos_out):
        count = sum(positions.get(p["element"]) == pos_out for p in get_starters())
        if not {pos_in, pos_out} <= {1, 2, 3, 4}:
            return False
        return (
            pos_in == pos_out
            or 1 not in (pos_in, pos_out)
            and count > {2: 3, 3: 2, 4: 1}[pos_out]
        )

    initial_score = compute_score()
    ids_in = []
    ids_out = []
    captains = [
        [p for p in get_starters() if p[flag]]
        for flag in ("is_captain", "is_vice_captain")
    ]
    promoted = all(captains) and [
        group[0]["element"] in points for group in captains
    ] == [False, True]
    if promoted:
        swap_multipliers(captains[0][0], captains[1][0])
    for substitute in [
        p for p in picks if p["multiplier"] == 0 and p["element"] in points
    ]:
        for absent in (p for p in get_starters() if p["element"] not in points):
            if can_substitute(
                positions.get(substitute["element"]), positions.get(absent["element"])
            ):
                swap_multipliers(substitute, absent)
                ids_in.append(substitute["element"])
                ids_out.append(absent["element"])
                break
    return initial_score, compute_score(), promoted, ids_in, ids_out


def test_substitution_requires_valid_formation(spark, league):
    starters = [10, 20, 21, 22, 30, 31, 32, 40]
    bench = [41, 11, 23]
    league.bootstrap(roster(*(player(n, position=n // 10) for n in starters + bench)))
    league.live(
        1,
        numbers({10: 1, 21: 1, 22: 1, 31: 4, 32: 1, 40: 1, 41: 10, 11: 50}, minutes=5),
    )
    picks = [
        make_pick(n, slot, int(n in starters))
        for slot, n in enumerate(starters + bench)
    ]
    picks[4] |= {"multiplier": 2, "is_captain": True}
    picks[5] |= {"is_vice_captain": True}
    league.picks(7, 1, {"picks": picks[::-1]})
    league.picks(7, 2, {"picks": picks})
    result = automatic_substitutions(spark, league.save())
    assert values(result, *SUBSTITUTION_COLUMNS) == [(7, 9, 23, True, [41], [30])]


def test_substitutions_match_reference_for_random_irregular_squads(spark, league):
    rng = Random(2)
    positions = {n: rng.choice([1, 2, 2, 3, 3, 4, 4, 5, None]) for n in range(28)}
    points = {n: rng.randrange(-2, 9) for n in rng.sample(range(30), 16)}
    league.bootstrap(roster(*(player(n, position=pos) for n, pos in positions.items())))
    league.live(1, numbers(points, minutes=1))
    choices = ([*range(30), None], [*range(9), None], [0, 0, 1, 1, 1, 2, -1, None])
    squads = [
        [
            make_pick(*map(rng.choice, choices), rng.random() < 0.2, rng.random() < 0.2)
            for _ in range(rng.randint(1, 18))
        ]
        for _ in range(400)
    ]
    for manager, picks in enumerate(squads):
        league.picks(manager, 1, {"picks": picks})
    expected = [
        (n, *simulate_substitutions(picks, positions, points))
        for n, picks in enumerate(squads)
    ]
    assert (
        values(automatic_substitutions(spark, league.save()), *SUBSTITUTION_COLUMNS)
        == expected
    )


def test_win_probabilities_match_exhaustive_enumeration():
    scores, totals = [-1, 2, 2, 6], [0, 3, 3, 40]
    distribution = RemainingPointsDistribution(
        *np.unique(scores, return_counts=True), draws=2
    )
    for league_totals in (totals[:3], totals):
        outcomes = product(
            [a + b for a, b in product(scores, scores)], repeat=len(league_totals)
        )
        final_totals = np.array(list(outcomes)) + league_totals
        expected = (final_totals == final_totals.max(axis=1, keepdims=True)).mean(
            axis=0
        )
        unique, inverse, counts = np.unique(
            league_totals, return_inverse=True, return_counts=True
        )
        assert distribution.win_chances(unique, counts)[inverse] == pytest.approx(
            expected, abs=1e-8
        )


def test_win_probabilities_scale_to_extreme_scores_and_large_leagues():
    distribution = RemainingPointsDistribution(
        np.array([0, 10**15]), np.array([1, 1]), draws=1
    )
    assert distribution.win_chances(np.array([0]), np.array([2])) == pytest.approx(
        [0.75]
    )
    assert distribution.win_chances(
        np.array([0]), np.array([10**7])
    ) == pytest.approx([0.5])


def test_win_probabilities_are_exact_at_season_end_and_for_single_contender(
    spark, league
):
    for gameweek in (37, 38):
        league.live(gameweek, numbers({1: 0, 2: 4}))
    for manager, gameweek, player_id in [
        (1, 37, 1),
        (2, 37, 2),
        (1, 38, 2),
        (3, 38, 1),
    ]:
        league.picks(manager, gameweek, squad(player_id))
    for league_id, manager in [
        (7, 1),
        (7, 2),
        (7, 2),
        (7, 3),
        (8, 1),
        (8, 4),
        (8, None),
    ]:
        league.member(league_id, manager)
    result = mini_league_win_chances(spark, league.save())
    assert values(result, *result.columns[1:]) == [
        (7, 37, 1, 0, 0.25),
        (7, 37, 2, 4, 1.0),
        (7, 38, 1, 4, 1.0),
        (7, 38, 2, 4, 1.0),
        (7, 38, 3, 0, 0.0),
        (8, 37, 1, 0, 1.0),
        (8, 38, 1, 4, 1.0),
    ]


def test_win_probabilities_match_monte_carlo_simulation_on_sample_data(spark):
    data_dir = get_sample_data_dir("sf0.01")
    rng = np.random.default_rng(1)
    standings = defaultdict(list)
    score_rows = run_query("FROM scores", data_dir)
    for row in mini_league_win_chances(spark, data_dir).collect():
        standings[row.season_id, row.gameweek, row.league_id].append(row)
    for season, gameweek, league_id in Random(1).sample(sorted(standings), 12):
        rows = standings[season, gameweek, league_id]
        history = (record for record in score_rows if record["gameweek"] <= gameweek)
        scores = [
            record["score"] for record in history if record["season_id"] == season
        ]
        draws = (rng.choice(scores, (20_000, 38 - gameweek)).sum(axis=1) for _ in rows)
        final_totals = np.array(
            [row.total + draw for row, draw in zip(rows, draws, strict=True)]
        )
        simulated = (final_totals == final_totals.max(axis=0)).mean(axis=1)
        assert [row.win_chance for row in rows] == pytest.approx(simulated, abs=0.015)
