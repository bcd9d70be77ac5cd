"""Forecast a player's next gameweek from their earlier gameweeks and their team's schedule."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    get,
    isnotnull,
    lit,
    sqrt,
    var_pop,
    when,
)

from touchline.functions.values import zero_if_null
from touchline.game import FORM_WINDOW, STAT_LINE_KEY, PLAYER_KEY, POSITIONS
from touchline.models import LAST_TRAINING_GAMEWEEK
from touchline.operators.players import get_unique_players
from touchline.operators.schedule import matches_in, with_calendar
from touchline.operators.stats import get_stat_lines
from touchline.sources.feeds import BOOTSTRAP, FIXTURES, LIVE
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint
from touchline.storage.warehouse import Warehouse

POINTS_QUALITY_TABLE = "points_forecast_quality"
APPEARANCE_QUALITY_TABLE = "appearance_forecast_quality"

# Minimum minutes played to count as a full appearance.
FULL_APPEARANCE_MINUTES = 60

# Feature lookback windows: the previous gameweek, recent form, and the season to date.
_LOOKBACK_WINDOWS = (1, FORM_WINDOW, "UNBOUNDED")
_RIDGE_PENALTY = 1e-3


def forecast_points(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Predict points for each held-out stat line with ridge regression, and report the RMSE."""
    forecasts, baseline = _fit_and_predict(landing, col("total_points"), "gaussian")

    def rmse(prediction: Column) -> Column:
        return sqrt(avg((prediction - col("actual")) ** 2))

    metrics = forecasts.agg(
        count("actual").alias("labels"),
        rmse(col("prediction")).alias("rmse"),
        rmse(lit(baseline)).alias("baseline_rmse"),
    )
    warehouse.report_figures(POINTS_QUALITY_TABLE, metrics)
    return forecasts.withColumnRenamed("prediction", "predicted")


def forecast_appearances(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Predict the full-appearance probability for each held-out stat line, and report metrics."""
    label = (col("minutes") >= FULL_APPEARANCE_MINUTES).cast("int")
    forecasts, _ = _fit_and_predict(landing, label, "binomial")
    labelled = forecasts.where(isnotnull("actual"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="prediction", labelCol="actual"
    )
    metrics = labelled.agg(
        count("*").alias("labels"),
        when(count("*") > 0, evaluator.evaluate(labelled)).alias("area_under_roc"),
        avg("prediction").alias("mean_probability"),
        avg("actual").alias("mean_label"),
    )
    warehouse.report_figures(APPEARANCE_QUALITY_TABLE, metrics)
    return forecasts.withColumnRenamed("prediction", "probability")


def _fit_and_predict(
    landing: Landing, label: Column, family: str
) -> tuple[DataFrame, float]:
    """Return held-out stat lines with `actual` and `prediction`, and the mean training label."""
    stat_lines = _with_features(landing)
    examples = checkpoint(
        stat_lines.select(*STAT_LINE_KEY, label.alias("actual"), "features")
    )
    is_train = col("gameweek") <= LAST_TRAINING_GAMEWEEK
    train_df = examples.where(is_train & isnotnull("actual"))
    test_df = examples.where(~is_train)

    mean, variance = train_df.agg(
        zero_if_null(avg("actual")), var_pop("actual")
    ).first()
    if variance:
        estimator = GeneralizedLinearRegression(
            family=family, labelCol="actual", regParam=_RIDGE_PENALTY
        )
        forecasts = estimator.fit(train_df).transform(test_df)
    else:
        forecasts = test_df.withColumn("prediction", lit(mean))
    return forecasts.select(*STAT_LINE_KEY, "actual", "prediction"), mean


def _with_features(landing: Landing) -> DataFrame:
    """Return stat lines with `features`, using only earlier gameweeks' stats to avoid leakage."""
    players = checkpoint(get_unique_players(landing.current(BOOTSTRAP)))
    stat_lines = get_stat_lines(
        landing.current(LIVE), ["minutes", "total_points", "ict_index"]
    )
    stat_lines = stat_lines.join(
        with_calendar(players, landing.current(FIXTURES)), PLAYER_KEY, "left"
    )
    stat_lines = stat_lines.withColumns(
        {
            "matches": matches_in(col("gameweek")),
            "home_matches": zero_if_null(
                get("calendar", col("gameweek") - 1)["home_matches"]
            ),
            "full_appearance": (col("minutes") >= FULL_APPEARANCE_MINUTES).cast("int"),
            "nineties": col("minutes") / 90,
        }
    )
    features = ["matches", "home_matches", "matches = 0", "position IS NULL"]
    features += [f"if(position = {position}, matches, 0)" for position in POSITIONS[1:]]

    # The remaining features are historical per-match rates, scaled by this gameweek's match count.
    for lookback in _LOOKBACK_WINDOWS:
        window_spec = (
            "(PARTITION BY season_id, id ORDER BY gameweek "
            f"RANGE BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"
        )
        past_matches = f"sum(matches) OVER {window_spec}"
        features.append(f"if({past_matches} > 0, 0, matches)")
        for stat in ("total_points", "ict_index", "full_appearance", "nineties"):
            features.append(
                f"matches * try_divide(sum({stat}) OVER {window_spec}, {past_matches})"
            )
    feature_cols = (expr(f"coalesce(double({feature}), 0)") for feature in features)
    return stat_lines.withColumn("features", array_to_vector(array(*feature_cols)))


def points_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return predicted and actual points for every stat line after the training gameweeks."""
    return forecast_points(Landing.of(spark, source), Warehouse.trial(spark))


def appearance_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Return the probability of 60+ minutes for every stat line after the training gameweeks."""
    return forecast_appearances(Landing.of(spark, source), Warehouse.trial(spark))
