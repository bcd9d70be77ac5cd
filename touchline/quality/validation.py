"""Validation reports for gameweeks, squads, ids and stat keys."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    size,
    when,
)

from touchline.functions.arrays import distinct_ids
from touchline.functions.gameweeks import count_gameweeks, explode_gameweeks
from touchline.functions.values import zero_if_null
from touchline.game import GAMEWEEK_KEY, SQUAD_KEY
from touchline.operators.entries import deduplicate_entries, explode_entries
from touchline.operators.players import (
    get_unique_players,
    explode_players,
    explode_teams,
)
from touchline.operators.ranking import top_n_per_group
from touchline.operators.responses import response_order
from touchline.operators.schedule import explode_match_sides
from touchline.operators.squads import explode_picks, filter_valid_squads
from touchline.operators.stats import explode_stats
from touchline.operators.summary import build_summary_opponents, with_status
from touchline.operators.unions import union_by_name
from touchline.sources.feeds import (
    BOOTSTRAP,
    FIXTURES,
    LIVE,
    PICKS,
    RAW_LIVE,
    SQUAD_OK,
    UNPLAYED,
)
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint


def gameweek_run_status(spark: SparkSession, source: Source) -> DataFrame:
    """Report per season and gameweek whether the summary is written, skipped or refused, and why."""
    landing = Landing.of(spark, source)
    bootstrap = checkpoint(landing.current(BOOTSTRAP).select("season_id", "teams"))
    opponents = build_summary_opponents(landing.current(FIXTURES), bootstrap)
    calendar = landing.table("seasons").select(
        "season_id", explode_gameweeks().alias("gameweek")
    )

    line_count = size(distinct_ids("id_list")).cast("bigint")
    live = (
        landing.decoded(LIVE)
        .select(
            *GAMEWEEK_KEY, "fetch_id", "fetched_at", "fault", line_count.alias("lines")
        )
        .groupBy(*GAMEWEEK_KEY)
        .agg(
            max_by("lines", when(isnull("fault"), response_order())).alias("lines"),
            max_by("fault", response_order()).alias("last_fault"),
        )
    )
    my_squads = filter_valid_squads(landing.only_my_picks().current(PICKS)).select(
        *SQUAD_KEY
    )
    status = (
        when(isnotnull("lines"), col("status"))
        .when(col("last_fault") != UNPLAYED, "live_failed")
        .otherwise(UNPLAYED)
    )
    return (
        with_status(calendar, bootstrap, opponents)
        .join(live, GAMEWEEK_KEY, "left")
        .join(my_squads, GAMEWEEK_KEY, "left")
        .select(
            *GAMEWEEK_KEY,
            status.alias("status"),
            zero_if_null("lines").alias("stat_lines"),
            isnotnull("manager_id").alias("has_squad"),
        )
    )


def squad_validation(spark: SparkSession, source: Source) -> DataFrame:
    """Validate every picks request, with counts that reveal anomalies in accepted squads."""
    valid_first_order = [isnotnull("fault"), response_order().desc()]
    selected_responses = top_n_per_group(
        Landing.of(spark, source).decoded(PICKS), SQUAD_KEY, valid_first_order, 1
    )
    arrays_to_count = {
        "picks": col("id_list"),
        "players": distinct_ids("id_list"),
        "captains": array_remove("is_captain_list", 0),
        "vice_captains": array_remove("is_vice_captain_list", 0),
    }
    return selected_responses.select(
        *SQUAD_KEY,
        coalesce("fault", "verdict").alias("verdict"),
        when(isnull("fault"), col("fetch_id")).alias("fetch_id"),
        *(
            when(col("verdict") == SQUAD_OK, size(array)).cast("bigint").alias(name)
            for name, array in arrays_to_count.items()
        ),
    )


def key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report duplicate ids that fan out summary rows and orphaned ids that resolve to no name."""
    landing = Landing.of(spark, source)
    bootstrap = checkpoint(landing.current(BOOTSTRAP))
    is_first = col("is_first")
    all_rows = lit(True)
    stats = explode_stats(landing.current(LIVE), [])
    picks = explode_picks(filter_valid_squads(landing.current(PICKS)), [])
    finding_counts = union_by_name(
        [
            _count_violations(
                explode_players(bootstrap),
                "id",
                listed=all_rows,
                repeated_player=~is_first,
            ),
            _count_violations(
                stats, "id", repeated_stats=~is_first, unknown_in_stats=is_first
            ),
            _count_violations(
                picks, "id", repeated_pick=~is_first, unknown_in_picks=all_rows
            ),
            _count_violations(
                explode_teams(bootstrap),
                "team_id",
                listed=all_rows,
                repeated_team=~is_first,
            ),
            _count_violations(
                get_unique_players(bootstrap), "team_id", unknown_team=all_rows
            ),
            _count_violations(
                explode_match_sides(landing.current(FIXTURES)),
                "team_id",
                unknown_in_fixtures=all_rows,
            ),
        ]
    )
    id_window = Window.partitionBy("season_id", "id_column", "id")
    is_listed = bool_or(col("finding") == "listed").over(id_window)
    return (
        finding_counts.withColumn("is_listed", is_listed)
        .where(col("finding").startswith("repeated") | ~col("is_listed"))
        .select("season_id", "finding", "id", "occurrences")
    )


def _count_violations(df: DataFrame, id_column: str, **conditions: Column) -> DataFrame:
    """Count the rows matching each named condition, per season and id."""
    return (
        df.where(isnotnull(id_column))
        .groupBy("season_id", col(id_column).alias("id"))
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .unpivot(["season_id", "id"], list(conditions), "finding", "occurrences")
        .where(col("occurrences") > 0)
        .withColumn("id_column", lit(id_column))
    )


def stats_key_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Report when each stat key appears in a season and how often it is filled, blank or absent."""
    live = Landing.of(spark, source).current(RAW_LIVE)
    entries = explode_entries(
        live, GAMEWEEK_KEY, {"id": "id_list", "sent": "sent_list"}
    )
    stat_values = deduplicate_entries(entries).select(
        *GAMEWEEK_KEY, posexplode_outer("sent").alias("place", "stat_key", "value")
    )
    # `lines_opened` counts each line once: under its first key, or the null key if it has none.
    key_profile = stat_values.groupBy("season_id", "stat_key").agg(
        F.min("gameweek").alias("first_gameweek"),
        F.max("gameweek").alias("last_gameweek"),
        count_gameweeks().alias("gameweeks"),
        count_if(col("value") != "").alias("lines_filled"),
        count("*").alias("lines_with_key"),
        count_if(zero_if_null("place") == 0).alias("lines_opened"),
    )
    season_line_count = F.sum("lines_opened").over(Window.partitionBy("season_id"))
    return (
        key_profile.withColumns(
            {
                "lines_blank": col("lines_with_key") - col("lines_filled"),
                "lines_absent": season_line_count - col("lines_with_key"),
            }
        )
        .where(isnotnull("stat_key"))
        .drop("lines_with_key", "lines_opened")
    )
