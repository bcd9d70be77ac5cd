"""Resumable end-to-end pipeline from landed responses to the season table."""

import json
import logging
from collections.abc import Iterable
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from touchline.environments import Environment
from touchline.game import GAMEWEEKS
from touchline.operators.skew import broadcast_if_small
from touchline.plans.publish import publish_changes
from touchline.plans.snapshot import refresh_players
from touchline.plans.summary import store_summary, load_summary_inputs
from touchline.sources.feeds import BOOTSTRAP, FIXTURES, LIVE
from touchline.sources.landing import Landing, Source
from touchline.storage.filesystem import read_text_file, write_note
from touchline.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass
class RunContext:
    """State shared across a run's stages: the selected responses and parsed responses by feed."""

    landing: Landing
    parsed: dict[str, DataFrame] = field(default_factory=dict)


def _run_snapshot_stage(run: RunContext, warehouse: Warehouse) -> None:
    run.parsed[BOOTSTRAP.name] = refresh_players(run.landing, warehouse)


def _run_summary_stage(run: RunContext, warehouse: Warehouse) -> None:
    store_summary(load_summary_inputs(run.landing, **run.parsed), warehouse)


def _run_publish_stage(_: RunContext, warehouse: Warehouse) -> None:
    publish_changes(warehouse)


STAGES = {
    "snapshot": _run_snapshot_stage,
    "summary": _run_summary_stage,
    "publish": _run_publish_stage,
}


def refresh_seasons(
    landing: Landing,
    environment: Environment,
    seasons: Iterable[int] | None = None,
    gameweeks: Iterable[int] = GAMEWEEKS,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> list[str]:
    """Run the stages in order for some or all listed seasons, and return the executed stage names.

    Each stage writes a completion marker under `run_id`, so a second call with that id resumes
    where the first one stopped. A stage that fails raises, and no later stage starts. Responses
    for seasons missing from the `seasons` table are ignored.
    """
    seasons = None if seasons is None else sorted(set(seasons))
    gameweeks = sorted(set(gameweeks))
    if unknown := set(gameweeks) - set(GAMEWEEKS):
        raise ValueError(f"no such gameweeks: {sorted(unknown)}")
    if stop_after not in (None, *STAGES):
        raise ValueError(f"no such stage: {stop_after!r}")

    spark = landing.spark
    run_id = run_id or uuid4().hex
    warehouse = environment.warehouse(spark)
    run = RunContext(_filter_landing(landing, seasons, gameweeks))
    run_params = json.dumps({"seasons": seasons, "gameweeks": gameweeks})
    executed_stages = []
    for name, run_stage in STAGES.items():
        marker_path = f"{warehouse.root}/runs/{run_id}/{name}.json"
        completed_params = read_text_file(spark, marker_path)
        if completed_params not in ("", run_params):
            raise ValueError(
                f"run {run_id} was started for another choice: {completed_params}"
            )
        if not completed_params:
            log.info("run %s: starting the %s stage", run_id, name)
            run_stage(run, warehouse)
            write_note(spark, marker_path, run_params)
            executed_stages.append(name)
        if name == stop_after:
            break
    return executed_stages


def _filter_landing(
    landing: Landing, seasons: list[int] | None, gameweeks: list[int]
) -> Landing:
    if seasons is not None:
        landing = landing.where(col("season_id").isin(seasons))
    season_ids = landing.table("seasons").select("season_id")
    # Picks don't need this filter: only listed seasons have a manager whose picks are read.
    filtered = landing.only(
        broadcast_if_small(season_ids, season_ids.count()), BOOTSTRAP, LIVE, FIXTURES
    )
    return filtered.for_gameweek_numbers(gameweeks)


def count_stage_rows(seasons: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count each stage's output rows per season, with the count and max of published gameweeks."""
    published = warehouse.spark.table(warehouse.season_table)
    counts = [
        warehouse.player_info.read()
        .groupBy("season_id")
        .agg(count("*").alias("snapshot_rows")),
        warehouse.summary.read()
        .groupBy("season_id")
        .agg(count("*").alias("stored_rows")),
        published.groupBy("season_id").agg(
            count("*").alias("published_rows"),
            count_distinct("gameweek").alias("gameweeks"),
            F.max("gameweek").alias("last_gameweek"),
        ),
    ]
    result = seasons.select("season_id")
    for stage_counts in counts:
        result = result.join(stage_counts, "season_id", "left")
    return result.fillna(
        0, ["snapshot_rows", "stored_rows", "published_rows", "gameweeks"]
    )


def season_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Run a trial refresh that stops before publishing and resumes; return row counts per season."""
    landing = Landing.of(spark, source)
    warehouse = Warehouse.trial(spark)
    environment = Environment(warehouse.root, warehouse.database)
    refresh_seasons(landing, environment, run_id="rehearsal", stop_after="summary")
    refresh_seasons(landing, environment, run_id="rehearsal")
    return count_stage_rows(landing.table("seasons"), warehouse)
