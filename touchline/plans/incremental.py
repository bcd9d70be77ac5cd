"""Incremental load: store and republish only what changed since the last logged run."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    current_timestamp,
    every,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    sort_array,
    when,
)

from touchline.game import GAMEWEEK_KEY
from touchline.operators.skew import broadcast_if_small
from touchline.operators.unions import union_by_name
from touchline.plans.publish import publish_changes, read_published_summary
from touchline.plans.summary import rebuild_summary
from touchline.quality.worklists import stale_since
from touchline.sources.feeds import FEEDS, LIVE
from touchline.sources.landing import Landing
from touchline.storage.scratch import checkpoint, checkpoint_all
from touchline.storage.tables import KeyedTable
from touchline.storage.warehouse import Warehouse

_LOG_SCHEMA = "season_id bigint, run int, cut timestamp, gameweeks array<int>, finished_at timestamp"


def run_log(warehouse: Warehouse) -> KeyedTable:
    """Return the run log table, with one row per season and completed run.

    Each row lists the `gameweeks` stored from data that landed before the cutoff, `cut`.
    """
    return warehouse.table("run_log", _LOG_SCHEMA, ["season_id", "run"])


def get_latest_cutoffs(warehouse: Warehouse) -> DataFrame:
    """Return the cutoff (`cut`) of each season's latest logged run."""
    return (
        run_log(warehouse)
        .read()
        .groupBy("season_id")
        .agg(max_by("cut", "run").alias("cut"))
    )


def catch_up(
    landing: Landing, warehouse: Warehouse, cut: datetime | None = None
) -> int:
    """Store and publish the gameweeks whose inputs changed since the last logged run.

    Reads data that landed before `cut` (all data if omitted) and returns the run number. The log
    is written last, so an interrupted run is simply repeated. A stale gameweek that is rejected
    keeps its previously stored data.
    """
    if cut:
        landing = landing.landed_before(cut)
    log_table = run_log(warehouse)
    run_number = (log_table.read().agg(F.max("run")).first()[0] or 0) + 1
    arrivals = union_by_name(
        landing.responses(feed).select("season_id", "landed_at") for feed in FEEDS
    )
    run_cutoff = lit(cut) if cut else expr("max(landed_at) + INTERVAL 1 MICROSECOND")
    last_landed = when(every(isnotnull("landed_at")), F.max("landed_at")).alias(
        "last_landed"
    )
    cutoffs, previous_cutoffs = checkpoint_all(
        arrivals.groupBy("season_id").agg(run_cutoff.alias("cut"), last_landed),
        get_latest_cutoffs(warehouse),
    )
    stale_gameweeks = checkpoint(
        _find_gameweeks_to_rebuild(landing, previous_cutoffs, cutoffs.drop("cut"))
    )

    stored_gameweeks = rebuild_summary(
        landing.for_gameweeks(stale_gameweeks), warehouse
    )
    publish_changes(warehouse)

    gameweeks = sort_array(collect_list("gameweek")).alias("gameweeks")
    log_entries = cutoffs.withColumns(
        {"run": lit(run_number), "finished_at": current_timestamp()}
    )
    stored_by_season = stored_gameweeks.groupBy("season_id").agg(gameweeks)
    log_table.replace(
        log_entries.join(stored_by_season, "season_id", "left"), keys=log_entries
    )
    return run_number


def _find_gameweeks_to_rebuild(
    landing: Landing, cutoffs: DataFrame, latest_arrivals: DataFrame
) -> DataFrame:
    """Return stale gameweeks for seasons with a cutoff, and all gameweeks for those without one.

    Response bodies are parsed and compared only for seasons with new data since their cutoff.
    """
    requested_gameweeks = landing.responses(LIVE).select(*GAMEWEEK_KEY).distinct()
    unprocessed_gameweeks = requested_gameweeks.join(cutoffs, "season_id", "anti")
    updated_seasons = cutoffs.join(latest_arrivals, "season_id").where(
        "(last_landed < cut) IS NOT TRUE"
    )
    if not (season_count := updated_seasons.count()):
        return unprocessed_gameweeks
    updated_seasons = broadcast_if_small(
        updated_seasons.select("season_id", "cut"), season_count
    )
    stale_gameweeks = stale_since(
        landing.only(updated_seasons.select("season_id")), updated_seasons
    )
    return unprocessed_gameweeks.unionByName(stale_gameweeks.select(*GAMEWEEK_KEY))


def read_published_with_runs(warehouse: Warehouse) -> DataFrame:
    """Read the published summary with run lineage columns.

    `stored_run` is the last run to store the gameweek; `published_run` last published the season.
    """
    log_entries = run_log(warehouse).read()
    log_entries = log_entries.select(
        "season_id", "run", explode("gameweeks").alias("gameweek")
    )
    stored_runs = log_entries.groupBy(*GAMEWEEK_KEY).agg(
        F.max("run").alias("stored_run")
    )
    latest_season_run = F.max("stored_run").over(Window.partitionBy("season_id"))
    summary = read_published_summary(warehouse)
    joined = summary.join(
        stored_runs.withColumn("published_run", latest_season_run), GAMEWEEK_KEY, "left"
    )
    return joined.select(*summary.columns, "stored_run", "published_run")
