"""Views from live responses to enriched player stats. Null and duplicate IDs are preserved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, inline

from touchline.game import GAMEWEEK_KEY, STAT_LINE_KEY, METRICS, STATS
from touchline.operators.players import build_player_dimension
from touchline.operators.responses import current
from touchline.operators.stats import explode_stats
from touchline.operators.summary import with_players
from touchline.plans.backfill import get_requested_gameweeks, with_gameweek
from touchline.sources.feeds import BOOTSTRAP, LIVE
from touchline.sources.landing import Landing, Source


def scan_live_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return every live response with its entry count and, if invalid, its `fault`."""
    decoded = Landing.of(spark, source).decoded(LIVE)
    entry_count = array_size("id_list").alias("entries")
    return decoded.select(*GAMEWEEK_KEY, "fetch_id", entry_count, "fault").distinct()


def skip_unplayed(spark: SparkSession, source: Source) -> DataFrame:
    """Return each played gameweek with the fetch ID of its current response."""
    return Landing.of(spark, source).current(LIVE).select(*GAMEWEEK_KEY, "fetch_id")


def flatten_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Explode current live responses into one row per entry, leaving metrics as strings."""
    live = current(Landing.of(spark, source).decoded(LIVE), LIVE)
    return live.select(*GAMEWEEK_KEY, inline("document.elements")).select(
        *STAT_LINE_KEY, "stats.*"
    )


def cast_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Cast each entry's eight metrics to numeric values; empty strings become null."""
    live = Landing.of(spark, source).current(LIVE)
    return explode_stats(live, METRICS).select(*STAT_LINE_KEY, *METRICS)


def gameweek_from_key(spark: SparkSession, source: Source) -> DataFrame:
    """Add the gameweek parsed from each backfill request's key, or null if the key is invalid."""
    return with_gameweek(Landing.of(spark, source).table("backfill_requests")).drop(
        "requested_at"
    )


def select_gameweeks(spark: SparkSession, source: Source) -> DataFrame:
    """Return entries for the gameweeks requested for backfill, parsing only their responses."""
    landing = Landing.of(spark, source)
    backfill_landing = landing.for_gameweeks(
        get_requested_gameweeks(landing.table("backfill_requests"))
    )
    return explode_stats(backfill_landing.current(LIVE)).select(*STAT_LINE_KEY, *STATS)


def join_stats_player(spark: SparkSession, source: Source) -> DataFrame:
    """Join each entry's points to the player's name and team, keeping unmatched entries."""
    landing = Landing.of(spark, source)
    points = explode_stats(landing.current(LIVE), ["total_points"]).select(
        *STAT_LINE_KEY, "total_points"
    )
    return with_players(points, build_player_dimension(landing.current(BOOTSTRAP)))
