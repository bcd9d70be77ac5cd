"""Cluster regular players from all seasons by playing style."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, lit, stddev_pop, struct

from touchline.operators.stats import STYLE_RATES, build_style_profiles
from touchline.session import run_concurrently
from touchline.sources.feeds import LIVE
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint

NUM_CLUSTERS = 6

# k-means only finds a local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.005


def player_style_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each regular player a `cluster` using k-means on standardized rates per 90 minutes."""
    profiles = checkpoint(build_style_profiles(Landing.of(spark, source).current(LIVE)))
    moments = (struct(avg(rate), stddev_pop(rate)) for rate in STYLE_RATES)
    standardized = [
        (col(rate) - mean) / stddev
        for rate, (mean, stddev) in zip(
            STYLE_RATES, profiles.agg(*moments).first(), strict=True
        )
        if stddev
    ]
    if not standardized:
        return profiles.withColumn("cluster", lit(0))

    # Collapse duplicate profiles into one weighted point so they don't dominate initialization.
    features = array_to_vector(array(*standardized))
    points = checkpoint(profiles.groupBy(*STYLE_RATES).count()).withColumn(
        "features", features
    )
    estimators = (
        KMeans(
            k=NUM_CLUSTERS,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
            weightCol="count",
            predictionCol="cluster",
        )
        for seed in _SEEDS
    )
    models = run_concurrently(
        spark, *(partial(estimator.fit, points) for estimator in estimators)
    )
    best_model = min(models, key=_clustering_cost)
    return best_model.transform(profiles.withColumn("features", features)).drop(
        "features"
    )


def _clustering_cost(model: KMeansModel) -> tuple[int, float]:
    """Return a sort key: the number of empty clusters, then the within-cluster sum of squares."""
    num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
    return NUM_CLUSTERS - num_nonempty, model.summary.trainingCost
