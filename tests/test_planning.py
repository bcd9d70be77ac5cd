"""Tests that transfer plans follow the rules on any data and choose well in targeted scenarios."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from tests.comparing import run_query, assert_same_rows, values
from tests.league import matches, numbers, player, roster, get_sample_data_dir, squad
from tests.messy import populate_messy_data
from touchline.advice.planning import transfer_plan
from touchline.game import (
    MIN_STARTERS,
    MAX_PER_TEAM,
    MAX_STARTERS,
    SQUAD_KEY,
    SQUAD_QUOTAS,
)

POSITIONS = [position for position, quota in SQUAD_QUOTAS.items() for _ in range(quota)]


def ids(text):
    return {int(token) for token in text.split(",") if token}


def is_valid_formation(positions):
    counts = Counter(positions)
    within_limits = (
        MIN_STARTERS[pos] <= counts[pos] <= MAX_STARTERS[pos] for pos in SQUAD_QUOTAS
    )
    return counts.total() == 11 and all(within_limits)


def expected_totals(plans):
    return plans.to_pandas().groupby(["season_id", "manager_id"]).expected_points.sum()


def test_plan_starts_after_latest_played_gameweek_even_for_stale_squad(spark, league):
    for season, latest_gameweek in ((1, 20), (2, 38)):
        league.bootstrap(roster(player(1)), season=season)
        for gameweek in (3, latest_gameweek):
            league.live(gameweek, numbers({1: 1}), season=season)
        league.picks(7, 3, squad(1), season=season)
    plan = transfer_plan(spark, league.save())
    assert values(plan, "season_id", "gameweek") == [
        (1, gameweek) for gameweek in range(21, 26)
    ]


def test_plan_buys_and_captains_double_gameweek_player_and_benches_blank(spark, league):
    owned = [
        player(slot, team=slot, position=pos) for slot, pos in enumerate(POSITIONS)
    ]
    double_id, over_budget_id, blank_id = 20, 21, 2
    candidates = [
        player(double_id, team=double_id, position=4),
        player(over_budget_id, team=21, cost=51),
    ]
    league.bootstrap(roster(*owned, *candidates))
    league.live(
        36,
        numbers(
            {
                **dict.fromkeys(range(15), 4),
                blank_id: 6,
                double_id: 4,
                over_budget_id: 90,
            }
        ),
    )
    fixtures = [(team, 99) for team in (*range(15), double_id, over_budget_id)]
    league.fixtures(
        37, matches(*fixtures[:blank_id], *fixtures[blank_id + 1 :], (99, double_id))
    )
    league.fixtures(38, matches(*fixtures))
    league.picks(7, 36, squad(*range(15)))

    first, second = transfer_plan(spark, league.save()).orderBy("gameweek").collect()

    assert (first.gameweek, first.transfer_in, first.captain_id) == (
        37,
        double_id,
        double_id,
    )
    assert POSITIONS[first.transfer_out] == 4 and blank_id in ids(first.bench)
    assert (first.starters_with_double, first.starters_with_blank) == (1, 0)
    assert first.expected_points == 10 * 2 + 2 * 4
    assert (second.gameweek, second.transfer_in, second.captain_id) == (
        38,
        None,
        blank_id,
    )


def test_final_gameweek_plan_matches_brute_force_optimum(spark, league):
    rng = Random(9)
    position = POSITIONS + [1, 2, 3, 4]
    cost = [rng.randrange(40, 44) for _ in position]
    points = [rng.randrange(-4, 20) for _ in position]
    player_ids = range(len(position))
    league.bootstrap(
        roster(*(player(p, None, position[p], cost[p]) for p in player_ids))
    )
    league.live(37, numbers(dict(enumerate(points))))
    squads = [
        {
            player_id
            for pos, quota in SQUAD_QUOTAS.items()
            for player_id in rng.sample(
                [p for p in player_ids if position[p] == pos], quota
            )
        }
        for _ in range(8)
    ]
    for manager, owned in enumerate(squads):
        league.picks(manager, 37, squad(*owned))

    plans = transfer_plan(spark, league.save()).orderBy("manager_id").collect()
    for plan, owned in zip(plans, squads, strict=True):
        candidate_squads = [owned] + [
            owned - {sold} | {bought}
            for sold in owned
            for bought in set(player_ids) - owned
            if position[bought] == position[sold] and cost[bought] <= cost[sold]
        ]
        best_score = max(
            sum(points[p] for p in lineup) + max(points[p] for p in lineup)
            for candidate in candidate_squads
            for lineup in combinations(candidate, 11)
            if is_valid_formation(position[p] for p in lineup)
        )
        assert plan.expected_points == best_score / 2


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_plans_satisfy_game_rules_regardless_of_shard_size(spark, league, tables):
    league.picks(50, 12, squad(*range(1, 23)))
    data_dir = (
        get_sample_data_dir("sf0.01")
        if tables == "sample"
        else populate_messy_data(league, 7).save()
    )
    players = {
        (row["season_id"], row["id"]): row
        for row in run_query("FROM players", data_dir)
    }
    squads = defaultdict(set)
    latest_squads_sql = """FROM holdings
        SEMI JOIN (SELECT season_id, manager_id, max(gameweek) AS gameweek
                   FROM scores WHERE gameweek <= 35 GROUP BY ALL)
            USING (season_id, manager_id, gameweek)
        JOIN (SELECT season_id, max(gameweek) AS now FROM played WHERE gameweek <= 35 GROUP BY ALL)
            USING (season_id)
        SEMI JOIN players USING (season_id)"""
    for row in run_query(latest_squads_sql, data_dir):
        squads[row["season_id"], row["manager_id"], row["now"]].add(row["id"])

    plans = transfer_plan(spark, data_dir, as_of=35, shard_size=2).toArrow()
    assert_same_rows(plans, transfer_plan(spark, data_dir, as_of=35))
    baseline_plans = transfer_plan(
        spark, data_dir, as_of=35, allow_transfers=False
    ).toArrow()
    gains = expected_totals(plans) - expected_totals(baseline_plans)
    assert gains.min() > -1e-6 and gains.max() > 0
    steps = {tuple(row[name] for name in SQUAD_KEY): row for row in plans.to_pylist()}
    assert len(steps) == plans.num_rows > 0
    for (season, manager, start), owned in squads.items():
        bank = 0
        for gameweek in range(start + 1, min(start + 5, 38) + 1):
            step = steps.pop((season, manager, gameweek))
            if step["transfer_in"] is not None:
                sold, bought = (
                    players[season, step[f"transfer_{direction}"]]
                    for direction in ("out", "in")
                )
                owned.remove(sold["id"])
                teams = [
                    players.get((season, player_id), {}).get("team_id")
                    for player_id in owned
                ]
                assert (
                    bought["id"] not in owned and bought["position"] == sold["position"]
                )
                assert (
                    bought["team_id"] is None
                    or teams.count(bought["team_id"]) < MAX_PER_TEAM
                )
                owned.add(bought["id"])
                bank += sold["now_cost"] - bought["now_cost"]
            starters = ids(step["starters"])
            assert step["bank"] == bank >= 0
            assert starters ^ ids(step["bench"]) == owned and starters <= owned
            assert {step["captain_id"], step["vice_captain_id"]} - {None} <= starters
            formation = (
                players[season, player_id]["position"] for player_id in starters
            )
            assert step["legal_formation"] == is_valid_formation(formation)
    assert not steps
