"""Incremental update after a gameweek: store its summary and republish."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc

from touchline.functions.values import zero_if_null
from touchline.game import GAMEWEEK_KEY
from touchline.operators.ranking import top_n_per_group
from touchline.operators.skew import broadcast_if_small
from touchline.plans.intake import ingest_feeds
from touchline.plans.publish import publish_changes, read_published_summary
from touchline.plans.snapshot import refresh_players
from touchline.plans.summary import store_summary, load_summary_inputs
from touchline.session import run_concurrently
from touchline.sources.feeds import LIVE, OPEN_LIVE
from touchline.sources.landing import Landing
from touchline.storage.scratch import checkpoint
from touchline.storage.warehouse import Warehouse


def update_latest(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Store each season's latest played gameweek, publish, and return its published rows.

    The rows include `stored_gameweeks`, the number of gameweeks now published for the season. If
    the latest gameweek is refused, there is no fallback to an earlier one.
    """
    bootstrap, latest = run_concurrently(
        warehouse.spark,
        lambda: refresh_players(landing, warehouse),
        lambda: _get_latest_live(landing, warehouse),
    )
    filtered_landing = landing.for_gameweeks(latest)
    store_summary(
        load_summary_inputs(filtered_landing, live=latest, bootstrap=bootstrap),
        warehouse,
    )
    publish_changes(warehouse)

    published = read_published_summary(warehouse)
    gameweek_count = count_distinct("gameweek").alias("stored_gameweeks")
    counts = published.groupBy("season_id").agg(gameweek_count)
    updated = latest.select(*GAMEWEEK_KEY).join(counts, "season_id")
    updated = broadcast_if_small(updated, latest.count())
    return published.join(updated, GAMEWEEK_KEY).select(
        *published.columns, "stored_gameweeks"
    )


def _get_latest_live(landing: Landing, warehouse: Warehouse) -> DataFrame:
    """Return the live response for each season's latest played gameweek.

    A stored gameweek is known to have been played, so earlier gameweeks are pruned before parsing.
    """
    stored = warehouse.summary.read_near(landing.responses(LIVE).select("season_id"))
    stored = stored.groupBy("season_id").agg(F.max("gameweek").alias("stored"))
    candidates = (
        landing.responses(LIVE)
        .select(*GAMEWEEK_KEY)
        .distinct()
        .join(stored, "season_id", "left")
        .where(col("gameweek") >= zero_if_null("stored"))
        .drop("stored")
    )
    (live,) = ingest_feeds(
        landing.for_gameweeks(checkpoint(candidates)), warehouse, OPEN_LIVE
    )
    return checkpoint(
        top_n_per_group(live, ["season_id"], [desc("gameweek")], 1).drop("place")
    )
