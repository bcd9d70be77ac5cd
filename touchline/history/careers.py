"""Player history that is lost when the current snapshot is overwritten."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    struct,
)

from touchline.functions.arrays import lookup
from touchline.game import GAMEWEEK_KEY, STAT_LINE_KEY, PLAYER_KEY
from touchline.operators.entries import (
    deduplicate_entries,
    get_array_columns,
    explode_entries,
)
from touchline.operators.players import PLAYER_FIELDS
from touchline.operators.responses import get_latest_responses, response_order
from touchline.operators.revisions import detect_entry_changes
from touchline.operators.skew import adaptive_skew_join
from touchline.sources.feeds import BOOTSTRAP, LIVE
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint_all

VERSIONED_COLUMNS = ("first_name", "second_name", "team_id", "position")


def player_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build SCD Type 2 history of player name, team and position (null `valid_to` is current)."""
    bootstrap = Landing.of(spark, source).usable(BOOTSTRAP)
    fields = {column: PLAYER_FIELDS[column] for column in VERSIONED_COLUMNS}
    changes = detect_entry_changes(
        bootstrap, BOOTSTRAP.request, PLAYER_FIELDS["id"], fields
    )
    player_window = Window.partitionBy(*PLAYER_KEY).orderBy("fetched_at", "fetch_id")
    versioned = changes.withColumns(
        {
            "version": count("after").over(player_window).cast("int"),
            "valid_from": col("fetched_at"),
            "valid_to": lead("fetched_at").over(player_window),
        }
    )
    upserts = versioned.where(isnotnull("after"))
    return upserts.select(*PLAYER_KEY, "version", "after.*", "valid_from", "valid_to")


def price_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return every player price change between consecutive bootstrap responses."""
    bootstrap = Landing.of(spark, source).usable(BOOTSTRAP)
    price_fields = {"cost": PLAYER_FIELDS["now_cost"]}
    changes = detect_entry_changes(
        bootstrap, BOOTSTRAP.request, PLAYER_FIELDS["id"], price_fields
    )
    return changes.where("before.cost <> after.cost").selectExpr(
        *PLAYER_KEY,
        "fetch_id",
        "fetched_at AS changed_at",
        "before.cost AS cost_before",
        "after.cost AS cost_after",
    )


def team_at_the_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return each stat line with the player's team when first recorded and their current team."""
    landing = Landing.of(spark, source)
    array_columns = get_array_columns("id", "total_points")
    roster_expr = "named_struct('ids', elements.id, 'teams', elements.team) AS roster"
    gameweeks, rosters = checkpoint_all(
        landing.usable(LIVE)
        .groupBy(*GAMEWEEK_KEY)
        .agg(
            F.min("fetched_at").alias("recorded_at"),
            max_by(struct(*array_columns.values()), response_order()).alias("live"),
        )
        .select(*GAMEWEEK_KEY, "recorded_at", "live.*"),
        landing.usable(BOOTSTRAP).selectExpr(
            "season_id", "fetch_id", "fetched_at", roster_expr
        ),
    )
    current_rosters = get_latest_responses(rosters, ["season_id"]).selectExpr(
        "season_id", "roster AS present"
    )
    with_rosters = _join_roster_as_of(gameweeks, rosters).join(
        current_rosters, "season_id", "left"
    )
    historical_team = lookup("roster.ids", "roster.teams", col("id"))
    current_team = lookup("present.ids", "present.teams", col("id"))
    return deduplicate_entries(
        explode_entries(
            with_rosters, [*GAMEWEEK_KEY, "roster", "present"], array_columns
        )
    ).select(
        *STAT_LINE_KEY,
        historical_team.alias("team_then"),
        current_team.alias("team_now"),
        coalesce(historical_team != current_team, lit(False)).alias("moved"),
        "total_points",
    )


def _join_roster_as_of(gameweeks: DataFrame, rosters: DataFrame) -> DataFrame:
    """Add the season's latest `roster` fetched at or before `recorded_at` (an as-of join).

    Each roster is a candidate only for the next `recorded_at`, and the latest candidates are
    forward-filled over the season's 38 gameweeks. This keeps the cost linear in the roster count.
    """
    season_times = gameweeks.groupBy("season_id").agg(
        collect_set("recorded_at").alias("times")
    )
    next_recorded_at = array_min(F.filter("times", lambda ts: ts >= col("fetched_at")))
    candidates = adaptive_skew_join(rosters, season_times, ["season_id"]).withColumn(
        "recorded_at", next_recorded_at
    )
    join_keys = ["season_id", "recorded_at"]
    latest_rosters = get_latest_responses(candidates, join_keys).select(
        *join_keys, "roster"
    )
    season_window = Window.partitionBy("season_id").orderBy("recorded_at")
    forward_filled = last("roster", ignorenulls=True).over(season_window)
    return gameweeks.join(latest_rosters, join_keys, "left").withColumn(
        "roster", forward_filled
    )
