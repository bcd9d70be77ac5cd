"""Change detection across successive responses to the same request."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    equal_null,
    isnotnull,
    isnull,
    max_by,
    posexplode_outer,
    struct,
    when,
)

from touchline.game import GAMEWEEK_KEY, STATS
from touchline.operators.entries import get_array_columns
from touchline.operators.responses import response_order
from touchline.operators.revisions import detect_entry_changes
from touchline.sources.feeds import FIXTURES, LIVE
from touchline.sources.landing import Landing, Source


def stat_corrections(spark: SparkSession, source: Source) -> DataFrame:
    """Return the player stat lines added, removed or changed by a gameweek refetch."""
    live = Landing.of(spark, source).usable(LIVE)
    changes = detect_entry_changes(
        live, LIVE.request, "id_list", get_array_columns(*STATS)
    )
    change_type = when(isnull("before"), "added").when(isnull("after"), "removed")
    changed_stats = [
        when(~equal_null(f"before.{stat}", f"after.{stat}"), stat)
        for stat in sorted(STATS)
    ]
    return changes.where(isnotnull("previous_fetch_id")).select(
        *GAMEWEEK_KEY,
        "fetch_id",
        "id",
        change_type.otherwise("changed").alias("kind"),
        when(change_type.isNull(), concat_ws(",", *changed_stats)).alias(
            "changed_keys"
        ),
        col("before.total_points").alias("points_before"),
        col("after.total_points").alias("points_after"),
    )


def fixture_reschedules(spark: SparkSession, source: Source) -> DataFrame:
    """Return the matches that are no longer scheduled in their original gameweek."""
    fixtures = Landing.of(spark, source).usable(FIXTURES)
    # Keep empty responses and null ids for now: they are needed to find each event's latest response.
    listings = fixtures.select(
        *FIXTURES.request,
        response_order().alias("response"),
        posexplode_outer("matches").alias("seq", "match"),
    )
    occurrence = struct("response", "seq", "event", "match.team_h", "match.team_a")
    per_event = listings.groupBy(
        *FIXTURES.request, col("match.id").alias("match_id")
    ).agg(F.min(occurrence).alias("first"), F.max("response").alias("last_listed"))
    latest_response = F.max("last_listed").over(Window.partitionBy(*FIXTURES.request))
    still_listed = when(col("last_listed") == latest_response, col("last_listed"))
    matches = (
        per_event.withColumn("still_listed", still_listed)
        .where(isnotnull("match_id"))
        .groupBy("season_id", "match_id")
        .agg(
            F.min("first").alias("first"),
            max_by("event", "still_listed").alias("event_now"),
            count("*").alias("events_seen"),
        )
    )
    return matches.where(~equal_null("event_now", "first.event")).select(
        "season_id",
        "match_id",
        "first.team_h",
        "first.team_a",
        col("first.event").alias("first_event"),
        "event_now",
        (col("event_now") - col("first.event")).alias("gameweeks_moved"),
        "events_seen",
    )
