"""Streams that upsert stat lines and the summary by gameweek as live responses arrive."""

from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.gameweeks import ascending_sequence
from touchline.game import GAMEWEEK_KEY, HORIZON
from touchline.operators.responses import select_current_and_invalid, usable
from touchline.operators.stats import get_stat_lines
from touchline.plans.intake import validate_feeds, ingest_feeds
from touchline.plans.quarantine import set_aside
from touchline.plans.snapshot import store_players
from touchline.plans.summary import SummaryInputs, store_summary
from touchline.session import run_concurrently
from touchline.sources.feeds import BOOTSTRAP, FIXTURES, LIVE, OPEN_LIVE, PICKS
from touchline.sources.landing import Landing, Source
from touchline.storage.ledger import get_ledger_table, filter_newer_than_applied
from touchline.storage.pointer import Pointer, Snapshot
from touchline.storage.scratch import checkpoint
from touchline.storage.tables import KeyedTable
from touchline.storage.warehouse import STATS_SCHEMA, Warehouse
from touchline.streaming.inbox import (
    StreamSource,
    landing_from_batches,
    get_checkpoint_location,
)


def get_stat_lines_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by `follow_stat_lines`."""
    schema = (
        f"season_id bigint, gameweek int, id bigint, {STATS_SCHEMA}, fetch_id bigint"
    )
    return warehouse.table("stat_lines", schema, GAMEWEEK_KEY, ["gameweek"])


def follow_stat_lines(inbox: StreamSource, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that upserts stat lines by gameweek and quarantines invalid responses."""
    spark = warehouse.spark
    ledger = get_ledger_table(warehouse, "streams/stat_lines/applied", LIVE)

    def replace_gameweeks(incoming_df: DataFrame) -> None:
        live = filter_newer_than_applied(incoming_df, ledger)
        get_stat_lines_table(warehouse).replace(get_stat_lines(live), keys=live)
        ledger.replace(live, keys=live)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        decoded_df = landing_from_batches(spark, {LIVE: batch_df}).decoded(LIVE)
        validated_df = checkpoint(select_current_and_invalid(decoded_df, LIVE))
        run_concurrently(
            spark,
            lambda: set_aside({LIVE: validated_df}, warehouse),
            lambda: replace_gameweeks(usable(validated_df)),
        )

    checkpoint_location = get_checkpoint_location(warehouse, "stat_lines")
    return inbox.follow(inbox.responses(LIVE), process_batch, checkpoint_location)


def start_summary_stream(
    inbox: StreamSource, static_source: Source, warehouse: Warehouse
) -> StreamingQuery:
    """Start a stream that rebuilds a gameweek's summary when a newer live response arrives for it.

    Players, fixtures and picks come from `static_source`. They are parsed, and the player snapshot
    is written, only in the first micro-batch and whenever those tables change.
    """
    spark = warehouse.spark
    ledger = get_ledger_table(warehouse, "streams/summary/applied", LIVE)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        (incoming_df,), invalid_responses = validate_feeds(
            landing_from_batches(spark, {LIVE: batch_df}), OPEN_LIVE
        )
        live = filter_newer_than_applied(incoming_df, ledger)
        static_inputs = _load_static_inputs(Landing.of(spark, static_source), warehouse)
        store_summary(
            SummaryInputs(
                live, *_filter_inputs_for_live(live, *static_inputs), invalid_responses
            ),
            warehouse,
        )
        ledger.replace(live, keys=live)

    checkpoint_location = get_checkpoint_location(warehouse, "summary")
    return inbox.follow(inbox.responses(LIVE), process_batch, checkpoint_location)


def _filter_inputs_for_live(
    live: DataFrame, bootstrap: DataFrame, fixtures: DataFrame, picks: DataFrame
) -> list[DataFrame]:
    """Filter the inputs to the seasons, upcoming events and squads of the gameweeks in `live`."""
    gameweeks_df = checkpoint(live.select(*GAMEWEEK_KEY))
    upcoming_gameweeks = ascending_sequence(
        col("gameweek") + 1, col("gameweek") + HORIZON
    )
    events_df = gameweeks_df.select(
        "season_id", explode(upcoming_gameweeks).alias("event")
    ).distinct()
    return [
        bootstrap.join(
            gameweeks_df.select("season_id").distinct(), "season_id", "semi"
        ),
        fixtures.join(events_df, FIXTURES.request, "semi"),
        picks.join(gameweeks_df, GAMEWEEK_KEY, "semi"),
    ]


def _load_static_inputs(landing: Landing, warehouse: Warehouse) -> list[DataFrame]:
    """Load the current responses for bootstrap, fixtures and the configured manager's picks.

    They are cached next to the stream's checkpoint. Landed files are immutable, so a fingerprint
    of their names and the season settings is enough to detect a stale cache.
    """
    spark = warehouse.spark
    feeds = (BOOTSTRAP, FIXTURES, PICKS)
    input_files = [sorted(landing.responses(feed).inputFiles()) for feed in feeds]
    settings_hash = F.sum(F.hash("season_id", "my_manager_id"))
    fingerprint = sha256(
        repr(
            (input_files, landing.table("seasons").agg(settings_hash).first())
        ).encode()
    )

    pointer = Pointer(spark, f"{warehouse.root}/streams/summary/inputs")
    snapshots = [Snapshot(spark, f"{pointer.folder}/{feed.name}") for feed in feeds]
    if (record := pointer.read()).get("fingerprint") != fingerprint.hexdigest():
        parsed_dfs = ingest_feeds(landing.only_my_picks(), warehouse, *feeds)
        write_tasks = (
            partial(snapshot.write, df)
            for snapshot, df in zip(snapshots, parsed_dfs, strict=True)
        )
        run_concurrently(
            spark, partial(store_players, parsed_dfs[0], warehouse), *write_tasks
        )
        pointer.write(record["version"] + 1, fingerprint=fingerprint.hexdigest())
    return [snapshot.read() for snapshot in snapshots]
