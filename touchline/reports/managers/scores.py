"""Squad score reports. Multipliers apply as submitted, without substitutions or penalties."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnotnull,
    lag,
    percentile_approx,
    when,
)

from touchline.functions.gameweeks import earliest_peak_gameweek
from touchline.functions.values import zero_if_null, total
from touchline.game import GAMEWEEK_KEY, MANAGER_KEY, SQUAD_KEY
from touchline.operators.ranking import with_rank_stats
from touchline.operators.scoring import (
    compute_running_totals,
    collect_score_histories,
    score_picks,
    compute_squad_scores,
    join_live_stats,
)
from touchline.operators.squads import filter_valid_squads
from touchline.operators.stats import select_stats
from touchline.sources.feeds import LIVE, PICKS
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint

PERCENTILES = (10, 50, 90, 99)

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def manager_gameweek_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each squad's score, captain score, bench points and no-shows per played gameweek."""
    landing = Landing.of(spark, source)
    squads = join_live_stats(
        filter_valid_squads(landing.current(PICKS)), landing.current(LIVE)
    )
    multiplier = col("multiplier")
    return (
        score_picks(squads, roles=["is_captain"], stats=["minutes"])
        .groupBy(*SQUAD_KEY)
        .agg(
            F.sum("earned").alias("score"),
            F.sum(col("earned") * col("is_captain")).alias("captain_score"),
            total(when(multiplier == 0, col("points"))).alias("bench_points"),
            count_if((multiplier > 0) & (zero_if_null("minutes") <= 0)).alias(
                "no_shows"
            ),
        )
    )


def captain_regret(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each manager's points gap between their captain and their highest-scoring pick.

    Only squads with exactly one captain are included.
    """
    landing = Landing.of(spark, source)
    squads = join_live_stats(
        filter_valid_squads(landing.current(PICKS)), landing.current(LIVE)
    )
    captain_stats = (
        score_picks(squads, roles=["is_captain"])
        .groupBy(*SQUAD_KEY)
        .agg(
            F.sum("is_captain").alias("captains"),
            F.sum(col("points") * col("is_captain")).alias("captain_points"),
            F.max("points").alias("best_points"),
        )
        .where(col("captains") == 1)
    )
    shortfall = col("best_points") - col("captain_points")
    return captain_stats.groupBy(*MANAGER_KEY).agg(
        count("*").alias("gameweeks"),
        F.sum("captain_points").alias("captain_points"),
        F.sum("best_points").alias("best_points"),
        F.sum(shortfall).alias("regret"),
        count_if(shortfall == 0).alias("best_calls"),
        earliest_peak_gameweek(shortfall).alias("worst_gameweek"),
    )


def my_squad_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the gameweek scores of `my_manager_id` with those of the season's other managers."""
    landing = Landing.of(spark, source)
    settings = landing.table("seasons").select("season_id", "my_manager_id").dropna()
    live = landing.current(LIVE).join(settings, "season_id")
    scores = compute_squad_scores(
        join_live_stats(filter_valid_squads(landing.current(PICKS)), live),
        "my_manager_id",
    )
    is_mine = (col("manager_id") == col("my_manager_id")).alias("is_mine")
    histogram = scores.groupBy(*GAMEWEEK_KEY, "my_manager_id", is_mine, "score").count()

    my_score = F.max(when(col("is_mine"), col("score"))).over(
        Window.partitionBy(*GAMEWEEK_KEY)
    )
    rival_count = when(~col("is_mine"), col("count"))
    rival_aggs = {
        "field_size": total(rival_count),
        "field_mean": F.sum(rival_count * col("score")) / F.sum(rival_count),
        "field_best": F.max(when(~col("is_mine"), col("score"))),
        "beaten_by": total(when(col("score") > col("my_score"), rival_count)),
    }
    cumulative_window = Window.partitionBy("season_id").orderBy("gameweek")
    return (
        histogram.withColumn("my_score", my_score)
        .where(isnotnull("my_score"))
        .groupBy(*GAMEWEEK_KEY, "my_manager_id", "my_score")
        .agg(*(expr.alias(name) for name, expr in rival_aggs.items()))
        .select(
            *GAMEWEEK_KEY,
            col("my_manager_id").alias("manager_id"),
            col("my_score").alias("score"),
            F.sum("my_score").over(cumulative_window).alias("running_score"),
            *rival_aggs,
        )
    )


def manager_overall_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Rank managers by season total after each played gameweek, from their first squad onward."""
    landing = Landing.of(spark, source)
    live = checkpoint(select_stats(landing.current(LIVE), ["total_points"]))
    scores = compute_squad_scores(
        join_live_stats(filter_valid_squads(landing.current(PICKS)), live)
    )
    totals = compute_running_totals(collect_score_histories(scores), live).where(
        "entered"
    )
    standings = with_rank_stats(
        totals.select(*SQUAD_KEY, "total"), GAMEWEEK_KEY, "total"
    )
    previous_ahead = lag("ahead").over(
        Window.partitionBy(*MANAGER_KEY).orderBy("gameweek")
    )
    return standings.select(
        *GAMEWEEK_KEY,
        "manager_id",
        "total",
        (col("ahead") + 1).alias("overall_rank"),
        (previous_ahead - col("ahead")).alias("movement"),
        col("field").alias("managers"),
    )


def approx_score_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each gameweek's score percentiles using mergeable quantile sketches."""
    landing = Landing.of(spark, source)
    scores = compute_squad_scores(
        join_live_stats(
            filter_valid_squads(landing.current(PICKS)), landing.current(LIVE)
        )
    )
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    score_stats = scores.groupBy(*GAMEWEEK_KEY).agg(
        count("*").alias("squads"),
        F.min("score").alias("lowest"),
        F.max("score").alias("highest"),
        percentile_approx("score", quantiles, _PERCENTILE_ACCURACY).alias("estimates"),
    )
    percentile_columns = {
        f"p{percentile}": get("estimates", index)
        for index, percentile in enumerate(PERCENTILES)
    }
    return score_stats.withColumns(percentile_columns).drop("estimates")
