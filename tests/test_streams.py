"""Test that streaming results match batch results despite out-of-order data and restarts."""

import os
from collections import defaultdict
from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_same_rows, run_sql, values
from tests.league import numbers, make_pick, player, roster, squad, write_table
from tests.messy import populate_messy_data
from touchline import plain_sql
from touchline.plans.summary import read_stored_summary
from touchline.sources.feeds import FEEDS, LIVE, PICKS
from touchline.storage.tables import KeyedTable
from touchline.streaming.gameweeks import (
    follow_stat_lines,
    start_summary_stream,
    get_stat_lines_table,
)
from touchline.streaming.health import follow_health, read_stored_health
from touchline.streaming.inbox import StreamSource
from touchline.streaming.ownership import follow_ownership, read_stored_ownership
from touchline.streaming.scores import follow_scores, get_scores_table


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamSource(spark, str(tmp_path / "inbox"))


@pytest.fixture
def messy(league):
    return populate_messy_data(league, seed=3)


def write_to_inbox(inbox, feed, rows):
    feed_dir = Path(inbox.folder, f"{feed.table}.parquet")
    write_table(rows, feed.table, feed_dir / f"{len(list(feed_dir.glob('*')))}.parquet")


def deliver_random_batches(league, inbox, *feeds):
    """Write the feeds' rows to the inbox in three random batches, yielding after each."""
    for feed in feeds:
        Random(5).shuffle(league.rows[feed.table])
    for batch_index in range(3):
        for feed in feeds:
            write_to_inbox(inbox, feed, league.rows[feed.table][batch_index::3])
        yield batch_index


def crash_before_ledger_commit(start_stream, monkeypatch):
    """Run a micro-batch that fails after writing its output but before committing to the ledger."""
    original_replace = KeyedTable.replace

    def fail_on_ledger_write(table, rows, keys):
        if "/streams/" in table.path:
            raise InterruptedError
        original_replace(table, rows, keys)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupt"
    ):
        patch.setattr(KeyedTable, "replace", fail_on_ledger_write)
        start_stream().awaitTermination()


def run_with_crash(start_stream, batches, monkeypatch):
    for batch_index in batches:
        if batch_index == 1:
            crash_before_ledger_commit(start_stream, monkeypatch)
        start_stream().awaitTermination()


def expected(query_name, league):
    return run_sql(plain_sql.load_statements()[query_name], league.save())


def test_reads_new_file_with_old_modification_time(league, inbox, warehouse):
    write_to_inbox(inbox, LIVE, [league.live(1, numbers({1: 0}))])
    follow_stat_lines(inbox, warehouse).awaitTermination()
    write_to_inbox(inbox, LIVE, [league.live(2, numbers({1: 0}))])
    os.utime(Path(inbox.folder, f"{LIVE.table}.parquet", "1.parquet"), (1, 1))
    follow_stat_lines(inbox, warehouse).awaitTermination()
    assert values(get_stat_lines_table(warehouse).read(), "gameweek") == [(1,), (2,)]


def test_summary_stream_picks_up_static_table_changes(league, inbox, warehouse):
    for gameweek, team in ((1, 1), (2, 2)):
        league.bootstrap(roster(player(1, team=team)))
        write_to_inbox(inbox, LIVE, [league.live(gameweek, numbers({1: 0}))])
        start_summary_stream(inbox, league.save(), warehouse).awaitTermination()
    assert values(read_stored_summary(warehouse), "gameweek", "team_id") == [
        (1, 1),
        (2, 2),
    ]


def test_ownership_stream_matches_batch_after_crash(
    messy, inbox, warehouse, monkeypatch
):
    start_stream = partial(follow_ownership, inbox, warehouse)
    run_with_crash(
        start_stream, deliver_random_batches(messy, inbox, PICKS), monkeypatch
    )
    actual_df = read_stored_ownership(warehouse)
    assert_same_rows(
        actual_df, expected("player_ownership", messy).select(actual_df.columns)
    )


def test_scores_stream_matches_batch_after_crash(messy, inbox, warehouse, monkeypatch):
    start_stream = partial(follow_scores, inbox, warehouse)
    run_with_crash(
        start_stream, deliver_random_batches(messy, inbox, LIVE, PICKS), monkeypatch
    )
    actual_df = (
        get_scores_table(warehouse).read().drop("picks_fetch_id", "live_fetch_id")
    )
    assert_same_rows(
        actual_df, expected("manager_gameweek_scores", messy).select(actual_df.columns)
    )


def test_running_stream_updates_and_deletes_scores(league, spark, tmp_path, warehouse):
    inbox = StreamSource(spark, str(tmp_path / "inbox"), poll_every="100 milliseconds")
    picks = league.picks(7, 1, {"picks": [make_pick(1, multiplier=2), make_pick(2)]})
    write_to_inbox(inbox, PICKS, [picks])
    write_to_inbox(inbox, LIVE, [])
    query = follow_scores(inbox, warehouse)

    def ingest_and_read_scores(feed, *rows):
        write_to_inbox(inbox, feed, list(rows))
        query.processAllAvailable()
        return values(
            get_scores_table(warehouse).read(),
            "score",
            "picks_fetch_id",
            "live_fetch_id",
        )

    try:
        live = league.live(1, numbers({1: 5, 2: 1}))
        assert ingest_and_read_scores(LIVE, live) == [
            (11, picks["fetch_id"], live["fetch_id"])
        ]
        stale_picks = league.picks(7, 1, squad(2), at=-1)
        assert (
            ingest_and_read_scores(PICKS, league.picks(7, 1, {"detail": "gone"})) == []
        )
        assert ingest_and_read_scores(PICKS, stale_picks, picks) == []
    finally:
        query.stop()


def test_feed_health(messy, inbox, warehouse):
    for _ in deliver_random_batches(messy, inbox, *FEEDS):
        follow_health(inbox, warehouse).awaitTermination()
    write_to_inbox(inbox, LIVE, messy.rows[LIVE.table])
    (replay_query := follow_health(inbox, warehouse)).awaitTermination()
    for state_operator in replay_query.lastProgress.stateOperators:
        assert "rocksdbGetCount" in state_operator.customMetrics

    rows_by_feed_day = defaultdict(dict)
    for feed in FEEDS:
        for row in messy.rows[feed.table]:
            rows_by_feed_day[feed.name, row["fetched_at"].date()][row["fetch_id"]] = row
    quarantined_rows = expected("response_quarantine", messy).to_pylist()
    invalid_json_ids = {
        row["fetch_id"] for row in quarantined_rows if row["reason"] == "not_json"
    }
    late_threshold = timedelta(hours=1)
    actual = read_stored_health(warehouse).toArrow().to_pylist()
    assert sorted(tuple(row.values()) for row in actual) == [
        (
            *feed_day,
            len(rows),
            len(invalid_json_ids & set(rows)),
            sum(
                row["landed_at"] - row["fetched_at"] > late_threshold
                for row in rows.values()
            ),
            max(row["landed_at"] for row in rows.values()),
        )
        for feed_day, rows in sorted(rows_by_feed_day.items())
    ]
