"""Live manager scores computed from the live and picks streams, both subject to corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from touchline.game import GAMEWEEK_KEY, SQUAD_KEY, STATS
from touchline.operators.entries import get_array_columns
from touchline.operators.scoring import compute_squad_scores, join_live_stats
from touchline.operators.skew import broadcast_semi_join, adaptive_skew_join
from touchline.operators.squads import ROLE_COLUMNS
from touchline.operators.unions import union_by_name
from touchline.plans.intake import REJECTED_RESPONSES, validate_mixed_feeds
from touchline.session import run_concurrently
from touchline.sources.columnar import decode_in_batches
from touchline.sources.feeds import LIVE, PICKS, SQUAD_OK, Feed
from touchline.sources.landing import MOST_BROADCAST_GAMEWEEKS
from touchline.storage.ledger import get_ledger_table, filter_newer_than_applied
from touchline.storage.scratch import checkpoint
from touchline.storage.tables import KeyedTable
from touchline.storage.warehouse import Warehouse
from touchline.streaming.inbox import StreamSource, get_checkpoint_location

_LIVE_LEDGER_DDL = "id_list array<bigint>, total_points_list array<bigint>"
_SQUAD_LEDGER_DDL = "verdict string, id_list array<bigint>, multiplier_list array<int>"


def get_scores_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table maintained by `follow_scores`, with one row per squad and played gameweek."""
    schema = (
        "season_id bigint, manager_id bigint, gameweek int, "
        "score bigint, picks_fetch_id bigint, live_fetch_id bigint"
    )
    return warehouse.table("manager_scores", schema, SQUAD_KEY, ["gameweek"])


def follow_scores(inbox: StreamSource, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that rescores changed squads and all squads in gameweeks with new stats."""
    spark = warehouse.spark
    live_ledger = get_ledger_table(
        warehouse, "streams/scores/live", LIVE, _LIVE_LEDGER_DDL
    )
    picks_ledger = get_ledger_table(
        warehouse, "streams/scores/picks", PICKS, _SQUAD_LEDGER_DDL
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        (live, picks), rejected = validate_mixed_feeds(batch_df, LIVE, PICKS)
        new_live, new_picks, _ = run_concurrently(
            spark,
            lambda: _filter_new_responses(live, live_ledger),
            lambda: _filter_new_responses(picks, picks_ledger),
            lambda: warehouse.report(REJECTED_RESPONSES, rejected),
        )
        live_stats, picks_to_score = run_concurrently(
            spark,
            lambda: _get_new_or_affected_responses(
                new_live, live_ledger, needed_by=new_picks
            ),
            lambda: _get_new_or_affected_responses(
                new_picks, picks_ledger, needed_by=new_live
            ),
        )
        valid_squads = picks_to_score.where(col("verdict") == SQUAD_OK)
        scores = compute_squad_scores(
            join_live_stats(valid_squads, live_stats), "fetch_id", "live_fetch_id"
        )
        scores = scores.withColumnRenamed("fetch_id", "picks_fetch_id")
        get_scores_table(warehouse).replace(scores, keys=picks_to_score)
        run_concurrently(
            spark,
            lambda: live_ledger.replace(
                new_live, keys=new_live.where("applied IS NOT NULL")
            ),
            lambda: picks_ledger.replace(
                new_picks, keys=new_picks.where("applied IS NOT NULL")
            ),
        )

    ledgers = {LIVE: live_ledger, PICKS: picks_ledger}
    stream_df = union_by_name(
        _read_decoded_stream(inbox, feed, ledger) for feed, ledger in ledgers.items()
    )
    return inbox.follow(
        stream_df, process_batch, get_checkpoint_location(warehouse, "scores")
    )


def _read_decoded_stream(
    inbox: StreamSource, feed: Feed, ledger: KeyedTable
) -> DataFrame:
    """Read and decode a feed's stream, keeping the ledger columns plus `fault` and `feed`.

    Filters on a micro-batch are not pushed down to the file scan, so splitting the raw feeds
    inside the batch would read both of them twice.
    """
    array_columns = get_array_columns(*STATS, *ROLE_COLUMNS).values()
    unused_columns = [
        column for column in array_columns if column not in ledger.columns
    ]
    decoded = decode_in_batches(feed, inbox.responses(feed), unused_columns)
    return decoded.select(*ledger.columns, "fault", lit(feed.name).alias("feed"))


def _filter_new_responses(responses: DataFrame, ledger: KeyedTable) -> DataFrame:
    """Return responses newer than those in the ledger, without reading its array columns."""
    array_columns = [column for column in ledger.columns if column.endswith("_list")]
    return filter_newer_than_applied(
        responses.select(*ledger.columns), ledger, unused=array_columns
    )


def _get_new_or_affected_responses(
    updates: DataFrame, ledger: KeyedTable, needed_by: DataFrame
) -> DataFrame:
    """Return a feed's new responses plus its unchanged ledger rows for gameweeks in `needed_by`."""
    if not ledger.exists():
        return updates.select(*ledger.columns)
    changed_gameweeks = checkpoint(needed_by.select(*GAMEWEEK_KEY).distinct())
    candidates = ledger.read_near(changed_gameweeks)
    if (
        changed_gameweeks.select("season_id").distinct().count()
        > MOST_BROADCAST_GAMEWEEKS
    ):
        affected = adaptive_skew_join(
            candidates, changed_gameweeks, GAMEWEEK_KEY, "semi"
        )
    else:
        affected = broadcast_semi_join(candidates, changed_gameweeks, "gameweek")
    unchanged = affected.join(updates, list(ledger.key), "anti")
    return updates.select(*ledger.columns).unionByName(checkpoint(unchanged))
