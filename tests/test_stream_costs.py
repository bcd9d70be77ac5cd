"""Test that each micro-batch processes only the data required by its responses."""

from unittest.mock import Mock

import pytest

from tests.comparing import values
from tests.league import (
    MY_MANAGER_ID,
    matches,
    numbers,
    player,
    roster,
    squad,
    write_table,
)
from tests.settings import disable_partition_coalescing
from tests.test_columnar import restrict_fallback_parser
from tests.test_scaling import explain_plan
from touchline.plans.intake import REJECTED_RESPONSES
from touchline.sources.feeds import LIVE, PICKS
from touchline.storage.ledger import get_ledger_table
from touchline.storage.scratch import checkpoint
from touchline.streaming import gameweeks
from touchline.streaming.inbox import StreamSource
from touchline.streaming.scores import follow_scores, get_scores_table


def test_batch_reads_only_relevant_fixtures_and_squads(
    league, warehouse, tmp_path, monkeypatch
):
    league.bootstrap(roster(player(1)))
    for gameweek in range(1, 10):
        league.fixtures(gameweek, matches((1, 2)))
        league.picks(MY_MANAGER_ID, gameweek, squad(1))
    new_rows = [league.live(2, numbers({1: 4}))]
    write_table(
        new_rows, LIVE.table, tmp_path / f"inbox/{LIVE.table}.parquet/a.parquet"
    )
    monkeypatch.setattr(
        gameweeks, "store_summary", spy := Mock(wraps=gameweeks.store_summary)
    )

    inbox = StreamSource(league.spark, str(tmp_path / "inbox"))
    gameweeks.start_summary_stream(inbox, league.save(), warehouse).awaitTermination()

    inputs, _ = spy.call_args.args
    assert values(inputs.fixtures, "event") == [(3,), (4,), (5,), (6,), (7,)]
    assert values(inputs.picks, "gameweek") == [(2,)]
    assert values(warehouse.summary.read(), "multiplier", "team_to_play_5") == [
        (1, "Birch")
    ]


def test_scoring_reads_responses_once_and_records_only_replaced_keys(
    league, warehouse, tmp_path
):
    inbox = StreamSource(league.spark, str(tmp_path / "inbox"))

    def run_batch(name: str, live: list[dict], picks: list[dict]) -> int:
        for feed, rows in ((LIVE, live), (PICKS, picks)):
            write_table(
                rows,
                feed.table,
                tmp_path / f"inbox/{feed.table}.parquet/{name}.parquet",
            )
        (query := follow_scores(inbox, warehouse)).awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    assert (
        run_batch(
            "a", [league.live(1, numbers({1: 4}))], [league.picks(7, 1, squad(1))]
        )
        == 2
    )
    # The invalid metric and the malformed body are synthetic.
    live = [
        league.live(1, numbers({1: 5, 2: 3})),
        league.live(1, numbers({1: 9}, threat="n/a")),
    ]
    picks = [
        league.picks(7, 1, squad(2)),
        league.picks(8, 1, squad(1)),
        league.picks(8, 1, "<"),
    ]
    assert run_batch("b", live, picks) == 5

    assert values(get_scores_table(warehouse).read(), "manager_id", "score") == [
        (7, 3),
        (8, 5),
    ]
    assert values(
        warehouse.read_report(REJECTED_RESPONSES), "feed", "manager_id", "reason"
    ) == [
        ("live", None, "bad_metric"),
        ("picks", 8, "not_json"),
    ]
    segments = get_ledger_table(warehouse, "streams/scores/picks", PICKS).segments()
    assert [(segment.rows, segment.keys) for segment in segments] == [(1, 0), (2, 1)]


@pytest.mark.parametrize(
    "limit, join", [(1, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_rescoring_avoids_fallback_parser_and_broadcasts_only_within_limit(
    league, warehouse, tmp_path, monkeypatch, limit, join
):
    inbox = StreamSource(league.spark, str(tmp_path / "inbox"))

    def run_batch(name: str, live: list[dict], picks: list[dict]) -> None:
        for feed, rows in ((LIVE, live), (PICKS, picks)):
            write_table(
                rows,
                feed.table,
                tmp_path / f"inbox/{feed.table}.parquet/{name}.parquet",
            )
        with disable_partition_coalescing(league.spark):
            follow_scores(inbox, warehouse).awaitTermination()

    restrict_fallback_parser(monkeypatch, "")
    monkeypatch.setattr(
        "touchline.streaming.scores.checkpoint", spy := Mock(wraps=checkpoint)
    )
    monkeypatch.setattr("touchline.streaming.scores.MOST_BROADCAST_GAMEWEEKS", limit)
    live = [league.live(gameweek, numbers({1: 4})) for gameweek in (1, 2)]
    run_batch("a", live, [league.picks(7, gameweek, squad(1)) for gameweek in (1, 2)])
    run_batch("b", [league.live(1, numbers({1: 6}))], [league.picks(8, 2, squad(1))])

    actual = values(
        get_scores_table(warehouse).read(), "manager_id", "gameweek", "score"
    )
    assert actual == [(7, 1, 6), (7, 2, 4), (8, 2, 4)]
    lines = [
        line
        for call in spy.call_args_list
        for line in explain_plan(*call.args).splitlines()
    ]
    assert {join in line for line in lines if "LeftSemi" in line} == {True}


def test_small_scores_partition_is_one_file_regardless_of_task_count(spark, warehouse):
    key_exprs = [
        "id % 2 * 500 AS season_id",
        "id AS manager_id",
        "int(id % 37) AS gameweek",
    ]
    value_exprs = ["id AS score", "id AS picks_fetch_id", "id AS live_fetch_id"]
    df = spark.range(1000).selectExpr(*key_exprs, *value_exprs)
    table = get_scores_table(warehouse)
    with disable_partition_coalescing(spark):
        table.replace(df, keys=df)
    assert (len(table.read().inputFiles()), table.read().count()) == (2, 1000)
