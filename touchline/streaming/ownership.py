"""Owner and captain counts per player, updated incrementally from each micro-batch of picks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.values import zero_if_null
from touchline.game import GAMEWEEK_KEY, STAT_LINE_KEY
from touchline.operators.squads import with_holdings
from touchline.plans.intake import ingest_feeds
from touchline.sources.feeds import PICKS
from touchline.storage.ledger import get_ledger_table, filter_newer_than_applied
from touchline.storage.scratch import checkpoint
from touchline.storage.tables import KeyedTable
from touchline.storage.warehouse import Warehouse
from touchline.streaming.inbox import (
    StreamSource,
    landing_from_batches,
    get_checkpoint_location,
)


def read_stored_ownership(warehouse: Warehouse) -> DataFrame:
    """Read the current `owners` and `captains` counts per gameweek and owned player."""
    return _get_counts_table(warehouse).read().drop("batch_id")


def follow_ownership(inbox: StreamSource, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that adds new squads to the counts and retracts replaced or withdrawn ones."""
    holdings_ddl = "held array<bigint>, captained array<bigint>"
    ledger = get_ledger_table(
        warehouse, "streams/ownership/applied", PICKS, holdings_ddl
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        (incoming_df,) = ingest_feeds(
            landing_from_batches(warehouse.spark, {PICKS: batch_df}), warehouse, PICKS
        )
        squads_df = filter_newer_than_applied(
            with_holdings(incoming_df).select(*ledger.columns), ledger
        )
        _apply_deltas_idempotently(
            checkpoint(_compute_count_deltas(squads_df)),
            batch_id,
            _get_counts_table(warehouse),
        )
        ledger.replace(squads_df, keys=squads_df)

    checkpoint_location = get_checkpoint_location(warehouse, "ownership")
    return inbox.follow(inbox.responses(PICKS), process_batch, checkpoint_location)


def _get_counts_table(warehouse: Warehouse) -> KeyedTable:
    counts_ddl = "owners bigint, captains bigint, batch_id bigint"
    schema = f"season_id bigint, gameweek int, id bigint, {counts_ddl}"
    return warehouse.table("player_ownership", schema, STAT_LINE_KEY, ["gameweek"])


def _compute_count_deltas(squads_df: DataFrame) -> DataFrame:
    def build_delta(sign: int, held_col: str, captained_col: str) -> Column:
        return struct(lit(sign).alias("sign"), col(held_col), col(captained_col))

    squad_deltas = array(
        build_delta(1, "held", "captained"),
        build_delta(-1, "applied.held", "applied.captained"),
    )
    is_captain = array_contains("captained", col("id")).cast("int")
    return (
        squads_df.select(*GAMEWEEK_KEY, inline(squad_deltas))
        .withColumn("id", explode("held"))
        .groupBy(*STAT_LINE_KEY)
        .agg(
            F.sum("sign").alias("more_owners"),
            F.sum(col("sign") * is_captain).alias("more_captains"),
        )
    )


def _apply_deltas_idempotently(
    deltas_df: DataFrame, batch_id: int, counts_table: KeyedTable
) -> None:
    """Apply a micro-batch's deltas to the counts without double counting on replay.

    Each row stores the ID of the last batch applied to it. Rows that drop to zero owners are
    deleted, and stay deleted on replay because the repeated decrement gives a negative count.
    """
    already_applied = col("batch_id").eqNullSafe(batch_id)
    count_exprs = {
        name: zero_if_null(name)
        + when(already_applied, 0).otherwise(col(f"more_{name}"))
        for name in ("owners", "captains")
    }
    updated_df = (
        deltas_df.join(counts_table.read_near(deltas_df), STAT_LINE_KEY, "left")
        .withColumns({**count_exprs, "batch_id": lit(batch_id)})
        .where(col("owners") > 0)
    )
    counts_table.replace(updated_df, keys=deltas_df)
