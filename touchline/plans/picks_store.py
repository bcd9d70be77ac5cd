"""A table of every manager's picks, maintained by upserting newly landed responses.

It holds one row of arrays per request, so a squad is always replaced as a unit. A withdrawn squad
leaves a tombstone row without picks; otherwise an older, late-arriving response would restore it.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from touchline.operators.entries import get_array_columns
from touchline.operators.squads import ROLE_COLUMNS, explode_valid_picks
from touchline.plans.intake import ingest_feeds
from touchline.sources.feeds import PICKS, SQUAD_OK
from touchline.sources.landing import Landing
from touchline.storage.ledger import get_ledger_table, filter_newer_than_applied
from touchline.storage.tables import KeyedTable
from touchline.storage.warehouse import Warehouse, build_columns_ddl


def get_picks_table(warehouse: Warehouse) -> KeyedTable:
    """Return the picks table; `outcome` records whether a squad was `inserted` or `replaced`."""
    roles_ddl = build_columns_ddl(
        get_array_columns(*ROLE_COLUMNS).values(), "array<int>"
    )
    status_ddl = "landed_at timestamp, verdict string, outcome string"
    return get_ledger_table(
        warehouse, "picks", PICKS, status_ddl, "id_list array<bigint>", roles_ddl
    )


def merge_picks(batch: Landing, warehouse: Warehouse) -> None:
    """Upsert or soft-delete squads from the responses in `batch`, ignoring stale responses."""
    table = get_picks_table(warehouse)
    (incoming,) = ingest_feeds(batch, warehouse, PICKS)
    updates = filter_newer_than_applied(incoming, table)
    outcome = when(col("applied.verdict") == SQUAD_OK, "replaced").otherwise("inserted")
    squad_columns = {
        column: when(col("verdict") == SQUAD_OK, col(column))
        for column in get_array_columns("id", *ROLE_COLUMNS).values()
    }
    table.replace(
        updates.withColumns({"outcome": outcome, **squad_columns}), keys=updates
    )


def read_stored_picks(warehouse: Warehouse, since: datetime) -> DataFrame:
    """Return one row per stored pick. `outcome` is `kept` for squads that landed before `since`."""
    outcome = when(col("landed_at") < since, "kept").otherwise(col("outcome"))
    squads = get_picks_table(warehouse).read().withColumn("outcome", outcome)
    return explode_valid_picks(squads, "fetch_id", "outcome")
