"""Tests for model quality on held-out gameweeks and for leakage of future data."""

from collections import defaultdict

import numpy as np
import pytest

from tests.comparing import run_query, assert_same_rows, values
from tests.league import numbers, get_sample_data_dir, squad
from tests.messy import MANAGERS, populate_messy_data
from touchline.models.forecasts import (
    APPEARANCE_QUALITY_TABLE,
    POINTS_QUALITY_TABLE,
    appearance_forecast,
    forecast_appearances,
    forecast_points,
    points_forecast,
)
from touchline.models.recommendations import (
    RECOMMENDATION_QUALITY_TABLE,
    player_recommendations,
    recommend_players,
)
from touchline.models.styles import player_style_clusters
from touchline.operators.stats import STYLE_RATES
from touchline.sources.landing import Landing


@pytest.fixture
def sample(spark):
    return Landing.of(spark, get_sample_data_dir("sf0.01"))


def test_points_forecast_beats_training_mean_baseline(sample, warehouse):
    forecasts = forecast_points(sample, warehouse).toPandas()
    (stats,) = run_query(
        """SELECT avg(total_points) FILTER (gameweek <= 25) AS mean,
                  count(*) FILTER (gameweek > 25) AS held_out
           FROM lines""",
        get_sample_data_dir("sf0.01"),
    )
    assert (
        len(forecasts) == stats["held_out"]
        and np.isfinite(forecasts["predicted"]).all()
    )
    rmse = np.sqrt(((forecasts["predicted"] - forecasts["actual"]) ** 2).mean())
    baseline_rmse = np.sqrt(((stats["mean"] - forecasts["actual"]) ** 2).mean())
    assert rmse <= 0.96 * baseline_rmse
    metrics = warehouse.read_report(POINTS_QUALITY_TABLE).first()
    assert (metrics.rmse, metrics.baseline_rmse) == pytest.approx((rmse, baseline_rmse))


def test_appearance_forecast_meets_auc_threshold_and_is_calibrated(sample, warehouse):
    forecasts = forecast_appearances(sample, warehouse).toPandas()
    assert forecasts["probability"].between(0, 1).all()
    labelled = forecasts.dropna()
    ranks = labelled["probability"].rank()[labelled["actual"] == 1]
    auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(labelled) - len(ranks))
    assert auc >= 0.75
    assert labelled["probability"].mean() == pytest.approx(
        labelled["actual"].mean(), abs=0.05
    )
    metrics = warehouse.read_report(APPEARANCE_QUALITY_TABLE).first()
    assert metrics.area_under_roc == pytest.approx(auc, abs=0.005)


@pytest.mark.parametrize("forecast", [points_forecast, appearance_forecast])
def test_target_gameweek_stats_do_not_leak_into_forecast(spark, league, forecast):
    populate_messy_data(league, seed=7)
    predictions = []
    for points, minutes in ((0, 0), (20, 90)):
        league.live(
            27, numbers(dict.fromkeys(range(30), points), minutes=minutes), at=999
        )
        predictions.append(
            forecast(spark, league.save()).where("gameweek <= 27").drop("actual")
        )
    assert_same_rows(*predictions)


@pytest.mark.parametrize("training_minutes", [[], [90], [90, 90], [90, 0]])
def test_forecasts_handle_empty_or_minimal_training_data(
    spark, league, training_minutes
):
    for gameweek, minutes in enumerate(training_minutes, start=1):
        league.live(gameweek, numbers({1: minutes}, minutes=minutes))
    league.live(30, numbers({1: None, 2: 3}))
    for forecast, lower, upper in (
        (points_forecast, -99, 199),
        (appearance_forecast, 0, 1),
    ):
        rows = forecast(spark, league.save()).collect()
        assert len(rows) == 2 and all(lower <= row[-1] <= upper for row in rows)


def test_style_clusters_converge_with_low_inertia(spark, sample):
    players = player_style_clusters(spark, sample).toPandas()
    scaled = (players[STYLE_RATES] - players[STYLE_RATES].mean()) / players[
        STYLE_RATES
    ].std(ddof=0)
    centroids = scaled.groupby(players["cluster"]).mean()
    assert list(centroids.index) == list(range(6))
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(players)), players["cluster"]]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.35 * (scaled.to_numpy() ** 2).sum()


@pytest.mark.parametrize("distinct", [1, 2, 6])
def test_few_distinct_profiles_get_one_cluster_each(spark, league, distinct):
    for gameweek in range(1, distinct + 1):
        ids = range(1000 * gameweek, 1000 * gameweek + (200 if gameweek == 1 else 2))
        league.live(
            gameweek, numbers(dict.fromkeys(ids), minutes=450, threat=str(gameweek**3))
        )
    styles = set(
        values(player_style_clusters(spark, league.save()), "cluster", "threat_per_90")
    )
    assert len(styles) == len({cluster for cluster, _ in styles}) == distinct


def test_recommendations_beat_random_baseline(sample, warehouse):
    hits = recommend_players(sample, warehouse).where("hit").count()
    metrics = warehouse.read_report(RECOMMENDATION_QUALITY_TABLE).first()
    assert metrics.hits == hits >= 1.3 * metrics.hits_by_chance >= 30


def test_recommendations_match_brute_force_across_shards(
    spark, league, warehouse, monkeypatch
):
    monkeypatch.setattr("touchline.models.recommendations.IDS_PER_BLOCK", 7)
    data_dir = populate_messy_data(league, seed=7).save()
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_query("FROM holdings", data_dir):
        split = train if row["gameweek"] <= 25 else holdout
        split[row["season_id"], row["manager_id"]].add(row["id"])
    expected, baseline_hits = [], 0
    for (season, manager), owned in sorted(train.items()):
        season_holdings = [
            ids for (season_id, _), ids in train.items() if season_id == season
        ]
        owners = {p: [ids for ids in season_holdings if p in ids] for p in owned}
        affinity = {
            candidate: np.mean(
                [np.mean([candidate in ids for ids in owners[p]]) for p in owned]
            )
            for candidate in set().union(*season_holdings) - owned
        }
        top_k = sorted(affinity, key=lambda p: (-affinity[p].round(10), p))[:5]
        holdout_ids = holdout[season, manager]
        baseline_hits += (
            len(top_k) * len(holdout_ids & set(affinity)) / max(len(affinity), 1)
        )
        expected += [
            (season, manager, rank, p, pytest.approx(affinity[p]), p in holdout_ids)
            for rank, p in enumerate(top_k, start=1)
        ]

    actual_df = recommend_players(Landing.of(spark, data_dir), warehouse, shard_size=4)
    assert values(actual_df, *actual_df.columns) == expected
    metrics = warehouse.read_report(RECOMMENDATION_QUALITY_TABLE).first()
    assert metrics.hits_by_chance == pytest.approx(baseline_hits)


def test_holdout_squads_affect_only_the_hit_column(spark, league):
    before = player_recommendations(spark, populate_messy_data(league, seed=7).save())
    for manager in MANAGERS:
        league.picks(manager, 26, squad(22, 23, 24, 500), at=999)
    assert_same_rows(
        player_recommendations(spark, league.save()).drop("hit"), before.drop("hit")
    )
