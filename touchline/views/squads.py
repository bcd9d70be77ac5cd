"""Views of the steps from picks responses to the summary's squad columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from touchline.game import GAMEWEEK_KEY, STAT_LINE_KEY, SQUAD_KEY
from touchline.operators.squads import (
    explode_picks,
    explode_valid_picks,
    filter_valid_squads,
)
from touchline.operators.stats import explode_stats
from touchline.operators.summary import with_roles
from touchline.sources.feeds import LIVE, PICKS
from touchline.sources.landing import Landing, Source


def scan_picks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each picks request's current response with its squad validation status (`verdict`)."""
    return (
        Landing.of(spark, source)
        .current(PICKS)
        .select(*SQUAD_KEY, "fetch_id", "verdict")
    )


def valid_picks(spark: SparkSession, source: Source) -> DataFrame:
    """Return the current picks responses that contain a valid squad, with their pick counts."""
    squads = filter_valid_squads(Landing.of(spark, source).current(PICKS))
    return squads.select(*SQUAD_KEY, "fetch_id", size("id_list").alias("picks"))


def flatten_picks(spark: SparkSession, source: Source) -> DataFrame:
    """Explode valid squads into one row per pick."""
    return explode_valid_picks(Landing.of(spark, source).current(PICKS))


def captain_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return each pick's captain and vice-captain flags as 0 or 1."""
    squads = filter_valid_squads(Landing.of(spark, source).current(PICKS))
    return explode_picks(squads, ["is_captain", "is_vice_captain"]).drop("is_first")


def join_squad_picks(spark: SparkSession, source: Source) -> DataFrame:
    """Join each live entry to the player's role in the user's squad, or null if not picked."""
    landing = Landing.of(spark, source).only_my_picks()
    entries = explode_stats(landing.current(LIVE), []).select(*STAT_LINE_KEY)
    return with_roles(entries, explode_valid_picks(landing.current(PICKS)))


def pad_missing_squad(spark: SparkSession, source: Source) -> DataFrame:
    """Return live entries with null role columns for gameweeks where the user has no squad."""
    landing = Landing.of(spark, source).only_my_picks()
    live = landing.current(LIVE).join(
        filter_valid_squads(landing.current(PICKS)), GAMEWEEK_KEY, "anti"
    )
    return with_roles(explode_stats(live, []).select(*STAT_LINE_KEY), my_picks=None)
