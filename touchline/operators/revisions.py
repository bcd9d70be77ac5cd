"""Detect changes between consecutive responses to the same request."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    concat,
    equal_null,
    explode,
    floor,
    lag,
    unix_seconds,
)

from touchline.functions.arrays import distinct_ids, lookup
from touchline.operators.responses import get_latest_responses, response_order
from touchline.operators.skew import adaptive_skew_join
from touchline.storage.scratch import checkpoint

_SLOT_SECONDS = 600


def link_to_previous(responses: DataFrame, request_cols: Sequence[str]) -> DataFrame:
    """Pair each distinct `fetch_id` with the `previous_fetch_id` of its request, if any.

    To avoid sorting a request that is polled all year in a single task, responses are linked within
    ten-minute slots, and the first in each slot is linked to the last in the previous slot.
    """
    slot = floor(unix_seconds("fetched_at") / _SLOT_SECONDS).alias("slot")
    slotted = responses.select(*request_cols, "fetch_id", "fetched_at", slot)
    request_window = Window.partitionBy(*request_cols).orderBy("slot")
    slot_boundaries = (
        slotted.groupBy(*request_cols, "slot")
        .agg(F.max(response_order())["fetch_id"].alias("last_of_slot"))
        .select(
            *request_cols,
            "slot",
            lag("last_of_slot").over(request_window).alias("handed_over"),
        )
    )
    slot_window = Window.partitionBy(*request_cols, "slot").orderBy(
        "fetched_at", "fetch_id"
    )
    previous_fetch_id = coalesce(lag("fetch_id").over(slot_window), "handed_over")
    return adaptive_skew_join(
        slotted, slot_boundaries, [*request_cols, "slot"], "left"
    ).select("fetch_id", previous_fetch_id.alias("previous_fetch_id"))


def detect_entry_changes(
    valid_df: DataFrame,
    request_cols: Sequence[str],
    ids_col: str,
    array_cols: Mapping[str, str],
) -> DataFrame:
    """Return one row per response and id whose first entry changed since the previous response.

    `array_cols` maps each compared field to its array, parallel to `ids_col`. `before` and `after`
    are structs of those fields, null on the side where the id is missing. All ids in a request's
    first response count as inserts; those rows have a null `previous_fetch_id`.
    """
    entries = arrays_zip(
        *(col(array).alias(field) for field, array in array_cols.items())
    )
    projected = valid_df.select(
        *request_cols,
        "fetch_id",
        "fetched_at",
        col(ids_col).alias("ids"),
        entries.alias("entries"),
    )
    responses = checkpoint(get_latest_responses(projected, ["fetch_id"]))
    previous = responses.selectExpr(
        "fetch_id AS previous_fetch_id",
        "ids AS previous_ids",
        "entries AS previous_entries",
    )
    # First responses skip the join with `previous`, where their null join keys would cause skew.
    predecessors = link_to_previous(responses, request_cols).join(
        previous, "previous_fetch_id"
    )
    all_ids = distinct_ids(concat("ids", coalesce("previous_ids", F.array())))
    return (
        responses.join(predecessors, "fetch_id", "left")
        .withColumn("id", explode(all_ids))
        .select(
            *request_cols,
            "fetch_id",
            "fetched_at",
            "previous_fetch_id",
            "id",
            lookup("previous_ids", "previous_entries", col("id")).alias("before"),
            lookup("ids", "entries", col("id")).alias("after"),
        )
        .where(~equal_null("before", "after"))
    )
