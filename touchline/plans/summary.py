"""The gameweek summary: stats, team, role and upcoming opponents per player and gameweek.

Unplayed gameweeks are skipped. A gameweek is *refused*, and reported instead of written, if its
season has no valid bootstrap response or an upcoming opponent's name can't be resolved. In both
cases any existing rows for the gameweek are preserved.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, inline, try_element_at

from touchline.game import GAMEWEEK_KEY, STATS
from touchline.operators.entries import get_array_columns
from touchline.operators.sheets import (
    DIMENSION_MAPS,
    resolve_dimensions,
    join_live_to_lookups,
    explode_map_lookup,
    build_season_map,
    build_season_role_map,
    build_season_lookups,
    join_squads_to_lookups,
)
from touchline.operators.squads import explode_picks, filter_valid_squads
from touchline.operators.stats import explode_stats
from touchline.operators.summary import WRITTEN, build_summary_opponents, with_status
from touchline.plans.intake import REJECTED_RESPONSES, validate_feeds
from touchline.plans.snapshot import store_players
from touchline.session import run_concurrently
from touchline.sources.feeds import BOOTSTRAP, FIXTURES, LIVE, OPEN_LIVE, PICKS
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint
from touchline.storage.tables import KeyedTable
from touchline.storage.warehouse import Warehouse

REFUSED_GAMEWEEKS = "refused_gameweeks"


class SummaryInputs(NamedTuple):
    """The current responses used to summarize a set of gameweeks.

    `broken` holds invalid responses found during validation, reported when the summary is written.
    """

    live: DataFrame
    bootstrap: DataFrame
    fixtures: DataFrame
    picks: DataFrame
    broken: DataFrame | None = None


def load_summary_inputs(landing: Landing, **preloaded: DataFrame) -> SummaryInputs:
    """Load and validate the feeds, except those whose current responses are passed by feed name."""
    feeds = [
        feed
        for feed in (OPEN_LIVE, BOOTSTRAP, FIXTURES, PICKS)
        if feed.name not in preloaded
    ]
    current, invalid = validate_feeds(landing.only_my_picks(), *feeds)
    loaded = {feed.name: df for feed, df in zip(feeds, current, strict=True)}
    return SummaryInputs(**preloaded, **loaded, broken=invalid)


def store_summary(inputs: SummaryInputs, warehouse: Warehouse) -> DataFrame:
    """Replace the gameweeks in `inputs.live` in a single write, and return the keys written.

    Player attributes come from the stored snapshot.
    """
    return _write_summary(inputs, _prepare_summary(inputs), warehouse)


def store_players_and_summary(inputs: SummaryInputs, warehouse: Warehouse) -> DataFrame:
    """Like `store_summary`, but first refresh the player snapshot for the input seasons."""
    return _write_summary(
        inputs, _prepare_summary_and_refresh_snapshot(inputs, warehouse), warehouse
    )


def rebuild_summary(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Refresh the player snapshot, then every played gameweek; return the gameweek keys written."""
    return store_players_and_summary(load_summary_inputs(landing), warehouse)


def rebuild_manager_summary(landing: Landing, warehouse: Warehouse) -> None:
    """Like `rebuild_summary`, but store the rows for every manager's picks instead."""
    stats = ["minutes", "total_points"]
    unused = list(
        get_array_columns(*(stat for stat in STATS if stat not in stats)).values()
    )
    current, invalid = validate_feeds(
        landing, LIVE, BOOTSTRAP, FIXTURES, PICKS, unused=unused
    )
    inputs = SummaryInputs(*current, invalid)
    prepared = _prepare_summary_and_refresh_snapshot(inputs, warehouse)
    entries = explode_stats(inputs.live.repartition("season_id"), stats)
    stats_lookup = build_season_map(entries, "numbers", ["gameweek", "id"], stats)
    squads = join_squads_to_lookups(
        filter_valid_squads(inputs.picks),
        _build_lookups(prepared, warehouse, stats_lookup),
    )
    squads = squads.withColumn("numbers", try_element_at("numbers", "gameweek"))
    picks = explode_picks(squads, keep=["numbers", *DIMENSION_MAPS])
    pick_stats = picks.select("*", inline(try_element_at("numbers", "id")))
    _write_and_report(
        resolve_dimensions(pick_stats), warehouse.manager_summary, prepared, warehouse
    )


class _PreparedSummary(NamedTuple):
    gameweeks: DataFrame
    opponents: DataFrame
    reports: dict[str, DataFrame]


def _prepare_summary(inputs: SummaryInputs) -> _PreparedSummary:
    """Compute the upcoming opponents, the gameweeks eligible for writing, and the error reports."""
    opponents = checkpoint(build_summary_opponents(inputs.fixtures, inputs.bootstrap))
    played = inputs.live.select(*GAMEWEEK_KEY)
    statuses = checkpoint(with_status(played, inputs.bootstrap, opponents))
    reports = {REFUSED_GAMEWEEKS: statuses.where(col("status") != WRITTEN)}
    if inputs.broken is not None:
        reports[REJECTED_RESPONSES] = inputs.broken
    return _PreparedSummary(
        statuses.where(col("status") == WRITTEN).drop("status"), opponents, reports
    )


def _prepare_summary_and_refresh_snapshot(
    inputs: SummaryInputs, warehouse: Warehouse
) -> _PreparedSummary:
    _, prepared = run_concurrently(
        warehouse.spark,
        lambda: store_players(inputs.bootstrap, warehouse),
        lambda: _prepare_summary(inputs),
    )
    return prepared


def _write_summary(
    inputs: SummaryInputs, prepared: _PreparedSummary, warehouse: Warehouse
) -> DataFrame:
    roles = build_season_role_map(
        filter_valid_squads(inputs.picks).repartition("season_id")
    )
    live = join_live_to_lookups(inputs.live, _build_lookups(prepared, warehouse, roles))
    live = live.withColumn("roles", try_element_at("roles", "gameweek"))
    entries = explode_stats(live, [*STATS, "other_stats"], "roles", *DIMENSION_MAPS)
    summary = explode_map_lookup(resolve_dimensions(entries), "roles", "id")
    summary = summary.withColumn("other_stats", coalesce("other_stats", create_map()))
    _write_and_report(summary, warehouse.summary, prepared, warehouse)
    return prepared.gameweeks


def _write_and_report(
    df: DataFrame, table: KeyedTable, prepared: _PreparedSummary, warehouse: Warehouse
) -> None:
    report_tasks = (
        partial(warehouse.report, *report) for report in prepared.reports.items()
    )
    write_task = partial(table.replace_arranged, df, prepared.gameweeks)
    run_concurrently(warehouse.spark, write_task, *report_tasks)


def _build_lookups(
    prepared: _PreparedSummary, warehouse: Warehouse, extra_lookup: DataFrame
) -> DataFrame:
    players = warehouse.player_info.read_near(prepared.gameweeks)
    return build_season_lookups(
        prepared.gameweeks, players, prepared.opponents, extra_lookup
    )


def read_stored_summary(warehouse: Warehouse) -> DataFrame:
    """Read the declared columns of the stored summary."""
    return warehouse.summary.read().drop("other_stats")


def gameweek_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return stats, team, squad role and the next five opponents per player and gameweek.

    Roles refer to the configured manager's squad.
    """
    warehouse = Warehouse.trial(spark)
    rebuild_summary(Landing.of(spark, source), warehouse)
    return read_stored_summary(warehouse)


def all_manager_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the summary's squad rows for every manager, not only the configured one."""
    warehouse = Warehouse.trial(spark)
    rebuild_manager_summary(Landing.of(spark, source), warehouse)
    return warehouse.manager_summary.read()
