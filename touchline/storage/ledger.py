"""Ledger tables that track the last applied response for each request.

A ledger is a `KeyedTable` with one row per request. Applying only responses newer than that row
makes a merge idempotent and tolerant of out-of-order and duplicate responses.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, struct

from touchline.operators.responses import response_order
from touchline.sources.feeds import Feed
from touchline.storage.scratch import checkpoint
from touchline.storage.tables import KeyedTable
from touchline.storage.warehouse import Warehouse


def get_ledger_table(
    warehouse: Warehouse, name: str, feed: Feed, *extra_columns: str
) -> KeyedTable:
    """Return a ledger table for `feed` that also stores `extra_columns`, given as DDL."""
    schema = ", ".join(
        [feed.request_schema, "fetch_id bigint, fetched_at timestamp", *extra_columns]
    )
    return warehouse.table(name, schema, feed.request, ["gameweek"])


def filter_newer_than_applied(
    responses: DataFrame, ledger: KeyedTable, unused: Sequence[str] = ()
) -> DataFrame:
    """Return the responses that are newer than their ledger row or have none.

    `responses` must be checkpointed and hold the current response for each request. The ledger row
    is added as the `applied` struct, null for new requests. Its `unused` columns are never read.
    """
    join_keys = list(ledger.key)
    applied_struct = struct(
        *(column for column in ledger.columns if column not in (*join_keys, *unused))
    )
    applied = ledger.read_near(responses).select(
        *join_keys, applied_struct.alias("applied")
    )
    is_newer = response_order() > struct("applied.fetched_at", "applied.fetch_id")
    newer = responses.join(applied, join_keys, "left").where(
        isnull("applied") | is_newer
    )
    return checkpoint(newer) if ledger.exists() else newer
