"""Test queries that cannot be expressed in plain SQL against brute-force implementations."""

from collections import Counter, defaultdict
from itertools import combinations, product
from math import ceil, floor
from random import Random

import pytest

from tests.comparing import run_query, assert_same_rows, run_sql, values
from tests.league import (
    LeagueBuilder,
    numbers,
    player,
    roster,
    get_sample_data_dir,
    squad,
)
from tests.messy import populate_messy_data
from touchline import plain_sql
from touchline.advice.budget import best_budget_squad
from touchline.advice.replacements import similar_players
from touchline.game import BUDGET, SQUAD_KEY, SQUAD_QUOTAS
from touchline.operators.itemsets import SQUADS_PER_SHARD
from touchline.operators.stats import STYLE_METRICS
from touchline.reports.leagues.communities import mini_league_communities
from touchline.reports.managers.copycats import similar_managers
from touchline.reports.managers.scores import approx_score_percentiles
from touchline.reports.ownership.combinations import (
    co_owned_pairs,
    frequent_player_sets,
)
from touchline.reports.ownership.shares import approx_distinct_owners
from touchline.reports.teams.strength import team_strength_ratings


@pytest.fixture(scope="module")
def messy(spark, tmp_path_factory):
    return populate_messy_data(
        LeagueBuilder(spark, tmp_path_factory.mktemp("messy")), seed=11
    ).save()


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory):
    """Build the messy dataset with enough extra managers that the sketches are no longer exact."""
    league = populate_messy_data(
        LeagueBuilder(spark, tmp_path_factory.mktemp("crowded")), seed=11
    )
    rng = Random(2)
    for gameweek in (1, 2, 3):
        league.live(gameweek, numbers({pid: pid**3 for pid in range(20)}), season=4)
        for manager in rng.sample(range(40_000), 15_000):
            league.picks(manager, gameweek, squad(*rng.sample(range(20), 5)), season=4)
    return league.save()


def get_holdings_by_key(data_dir, *key_columns):
    """Return the set of (gameweek, player ID) holdings for each grouping key."""
    groups = defaultdict(set)
    for row in run_query("FROM holdings", data_dir):
        groups[tuple(row[name] for name in key_columns)].add(
            (row["gameweek"], row["id"])
        )
    return groups


def test_co_owned_pairs_match_sql_when_season_is_sharded(spark, messy):
    expected = run_sql(plain_sql.load_statements()["co_owned_pairs"], messy)
    assert_same_rows(co_owned_pairs(spark, messy, shard_size=3), expected)


@pytest.mark.parametrize("shard_size", [SQUADS_PER_SHARD, 9])
def test_frequent_itemsets_match_brute_force(spark, messy, shard_size):
    for data_dir in (messy, get_sample_data_dir("sf0.001")):
        support = Counter()
        for (season, _, gameweek), holdings in get_holdings_by_key(
            data_dir, *SQUAD_KEY
        ).items():
            ids = sorted(player_id for _, player_id in holdings)
            for size in range(2, 6):
                support.update(
                    (season, gameweek, itemset) for itemset in combinations(ids, size)
                )
        squads = {
            (s, g): n
            for s, g, n in map(dict.values, run_query("FROM squad_counts", data_dir))
        }
        expected = sorted(
            (
                season,
                gameweek,
                ",".join(map(str, ids)),
                len(ids),
                count,
                squads[season, gameweek],
            )
            for (season, gameweek, ids), count in support.items()
            if count >= 5 and 10 * count >= 3 * squads[season, gameweek]
        )
        actual_df = frequent_player_sets(spark, data_dir, shard_size)
        assert expected and values(actual_df, *actual_df.columns) == expected


def brute_force_similar_managers(data_dir):
    holdings = sorted(get_holdings_by_key(data_dir, "season_id", "manager_id").items())
    return {
        (season, manager_a, manager_b, len(a & b), len(a & b) / len(a | b))
        for ((season, manager_a), a), ((other_season, manager_b), b) in combinations(
            holdings, 2
        )
        if season == other_season and 5 * len(a & b) >= 4 * len(a | b)
    }


def test_similar_managers(spark, league):
    rng = Random(4)
    for season, manager in product((1, 2), range(90)):
        template = range(manager % 3 * 6, manager % 3 * 6 + 9)
        for gameweek in range(1, 5):
            num_replaced = rng.choice((0, 0, 0, 1, 2))
            ids = [
                *template[num_replaced:],
                *rng.sample(range(30, 60), num_replaced),
                None,
            ]
            league.picks(manager, gameweek, squad(*ids), season=season)
    league.picks(100, 1, squad(None))
    league.picks(101, 1, squad(None))

    for data_dir in (league.save(), get_sample_data_dir("sf0.01")):
        expected = brute_force_similar_managers(data_dir)
        actual = [
            tuple(row)
            for row in similar_managers(spark, data_dir, tile_size=4).collect()
        ]
        assert len(set(actual)) == len(actual) >= max(1, floor(0.95 * len(expected)))
        assert {pair for pair in expected if pair[-1] == 1} <= set(actual) <= expected


def test_similar_players_match_sql_with_tied_distances(spark, league):
    rng = Random(5)
    player_ids = rng.sample(range(1000), 300)
    league.bootstrap(
        roster(*(player(pid, position=min(pid // 8, 4)) for pid in player_ids))
    )
    features = (
        {metric: str(rng.randrange(5)) for metric in STYLE_METRICS} for _ in player_ids
    )
    entries = [
        {"id": pid, "stats": {"minutes": 450, **next(features)}} for pid in player_ids
    ]
    league.live(1, {"elements": entries})
    data_dir = league.save()
    expected = run_sql(plain_sql.load_statements()["similar_players"], data_dir)
    assert_same_rows(similar_players(spark, data_dir), expected)


def test_connected_components_span_long_chains_across_seasons(spark, league):
    rng = Random(6)
    chain = rng.sample(range(1000, 2000), 300)
    leagues = {(i % 2, i): chain[i : i + 2] for i in range(299)}
    leagues |= {(3, i): rng.choices(range(-50, 300), k=i % 4) for i in range(150)}
    for (season, league_id), members in leagues.items():
        for manager in [*members, *members, None]:
            league.member(league_id, manager, season)

    components = []
    for members in filter(None, map(set, leagues.values())):
        merged = members.union(
            *(component for component in components if component & members)
        )
        components = [
            merged,
            *(component for component in components if not component & members),
        ]
    expected = sorted(
        (manager, min(component), len(component), league_count)
        for component in components
        for league_count in [
            sum(bool(component & set(members)) for members in leagues.values())
        ]
        for manager in component
    )
    actual_df = mini_league_communities(spark, league.save())
    assert values(actual_df, *actual_df.columns) == expected


def test_team_ratings_satisfy_colley_equations(spark, messy):
    sides_by_team = defaultdict(list)
    for side in run_query(
        "FROM finished_sides WHERE team_id <> team_against_id", messy
    ):
        sides_by_team[side["season_id"], side["team_id"]].append(side)
    ratings = {row[:2]: row for row in team_strength_ratings(spark, messy).collect()}
    assert set(ratings) == set(sides_by_team)
    for (season, _), team in ratings.items():
        sides = sides_by_team[season, team.team_id]
        wins = sum(side["goals_for"] > side["goals_against"] for side in sides)
        losses = sum(side["goals_for"] < side["goals_against"] for side in sides)
        opponent_rating_sum = sum(
            ratings[season, side["team_against_id"]].rating for side in sides
        )
        assert (team.matches, team.wins, team.losses) == (len(sides), wins, losses)
        expected_rating = (1 + (wins - losses) / 2 + opponent_rating_sum) / (
            2 + len(sides)
        )
        assert team.rating == pytest.approx(expected_rating)


def test_budget_squad_matches_brute_force_optimum(spark, league):
    rng, player_pools = Random(8), {}
    positions = [
        position for position, quota in SQUAD_QUOTAS.items() for _ in range(quota + 2)
    ]
    for season, cost_limit in enumerate((60, 95, 100, 105, 400)):
        pool = player_pools[season] = {
            player_id: (position, rng.randrange(40, cost_limit), rng.randrange(-3, 9))
            for player_id, position in enumerate(positions)
        }
        eligible = (
            player(pid, 1, position, cost) for pid, (position, cost, _) in pool.items()
        )
        ineligible = (
            player(90, cost=None),
            player(91, position=None),
            player(92, cost=BUDGET + 1),
        )
        league.bootstrap(roster(*eligible, *ineligible), season=season)
        points_by_player = {
            pid: points for pid, (_, _, points) in pool.items() if points
        }
        league.live(
            1, numbers({**points_by_player, 90: 99, 91: 99, 92: 99}), season=season
        )

    def sum_points_and_cost(pool, ids):
        return sum(pool[pid][2] for pid in ids), sum(pool[pid][1] for pid in ids)

    actual = {
        row.season_id: row for row in best_budget_squad(spark, league.save()).collect()
    }
    assert 1 < len(actual) < len(player_pools)
    for season, pool in player_pools.items():
        position_combos = (
            combinations([pid for pid in pool if pool[pid][0] == position], quota)
            for position, quota in SQUAD_QUOTAS.items()
        )
        totals = (
            sum_points_and_cost(pool, sum(combo, ()))
            for combo in product(*position_combos)
        )
        best = max(
            ((points, -cost) for points, cost in totals if cost <= BUDGET), default=None
        )
        if best is None:
            assert season not in actual
            continue
        _, points, cost, ids = actual[season]
        assert (points, cost) == sum_points_and_cost(pool, ids) == (best[0], -best[1])
        assert (
            ids == sorted(set(ids))
            and Counter(pool[pid][0] for pid in ids) == SQUAD_QUOTAS
        )


def test_approx_distinct_owners_are_within_tolerance(spark, crowded):
    exact_rows = run_query(
        """SELECT season_id, gameweek, id,
                  sum(count(*) FILTER (gameweek = debut))
                      OVER (PARTITION BY season_id, id ORDER BY gameweek)::BIGINT
           FROM (SELECT *, min(gameweek) OVER (PARTITION BY season_id, manager_id, id) AS debut
                 FROM holdings)
           GROUP BY season_id, gameweek, id""",
        crowded,
    )
    exact = {tuple(key): owners for *key, owners in map(dict.values, exact_rows)}
    approx = {
        row[:3]: row.owners_so_far
        for row in approx_distinct_owners(spark, crowded).collect()
    }
    assert set(approx) == set(exact) and approx != exact
    assert all(
        abs(approx[key] - owners) <= 0.05 * owners for key, owners in exact.items()
    )


def test_approx_percentiles_are_within_tolerance(spark, crowded):
    query = "SELECT season_id, gameweek, list(score ORDER BY score) FROM scores GROUP BY ALL"
    exact = {
        tuple(key): scores
        for *key, scores in map(dict.values, run_query(query, crowded))
    }
    approx = approx_score_percentiles(spark, crowded).collect()
    assert sorted((row.season_id, row.gameweek) for row in approx) == sorted(exact)
    for row in approx:
        scores = exact[row.season_id, row.gameweek]
        assert (row.squads, row.lowest, row.highest) == (
            len(scores),
            scores[0],
            scores[-1],
        )
        for percentile in (10, 50, 90, 99):
            min_rank = max(1, floor((percentile - 1) * len(scores) / 100))
            max_rank = ceil((percentile + 1) * len(scores) / 100)
            assert row[f"p{percentile}"] in scores[min_rank - 1 : max_rank]
