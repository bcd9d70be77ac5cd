"""Tests that batch decoding matches row-wise decoding on synthetic and corrupted bodies."""

import json
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error, when

from tests.comparing import values
from tests.league import numbers, make_pick, player, roster, squad
from tests.settings import disable_partition_coalescing
from tests.test_scaling import explain_plan
from touchline.environments import Environment
from touchline.game import COUNTS, METRICS
from touchline.plans import refresh
from touchline.plans.intake import validate_feeds
from touchline.sources import feeds
from touchline.sources.columnar import decode_in_batches
from touchline.sources.feeds import BOOTSTRAP, FIXTURES, LIVE, OPEN_LIVE, PICKS

EDGE_CASE_NUMBERS = [0, -7, 1.0, 2**31, 2**63 - 1, 2**63, 1e30, float("nan")]
EDGE_CASE_TEXTS = [
    "",
    "7",
    "-0.0",
    "007.50",
    ".5",
    "1.",
    "+1",
    "1e5",
    "n/a",
    "é",
    'a"}',
    "2023-01-02",
]
EDGE_CASE_VALUES = [
    *EDGE_CASE_NUMBERS,
    *EDGE_CASE_TEXTS,
    None,
    True,
    {},
    [],
    [None, {"stats": {"x": None}}],
    [[[[[1]]]]],
]


def restrict_fallback_parser(monkeypatch, *allowed_bodies: str) -> None:
    """Fail the job if a body outside `allowed_bodies` reaches Spark's JSON parser."""
    original_with_document = feeds.with_document

    def guarded_with_document(df, text_col, schema):
        checked_col = when(
            ~text_col.isin(*allowed_bodies), raise_error(text_col)
        ).otherwise(text_col)
        return original_with_document(df, checked_col, schema)

    monkeypatch.setattr(feeds, "with_document", guarded_with_document)


def generate_bodies(feed, count: int) -> list[str | None]:
    rng = Random(1)

    def fuzz_fields(fields: dict) -> dict:
        fields = list(fields.items())
        if rng.random() < 0.1:
            fields.pop(rng.randrange(len(fields)))
        if rng.random() < 0.2:
            name = rng.choice(
                [*dict(fields), "starts", "minute", "ids", "ID", "", "a b"]
            )
            fields.append((name, rng.choice(EDGE_CASE_VALUES)))
        rng.shuffle(fields)
        return dict(fields)

    def make_entry() -> dict:
        if feed is PICKS:
            return fuzz_fields(make_pick(rng.randrange(99), captain=rng.random() < 0.5))
        stats = {name: rng.randrange(-3, 90) for name in COUNTS}
        stats |= {
            name: str(round(rng.random() * 9, rng.randrange(18))) for name in METRICS
        }
        stats |= rng.choice(
            [{}, {}, {"starts": 1}, {"fit": False, "role": "left wing"}]
        )
        return fuzz_fields({"id": rng.randrange(99), "stats": fuzz_fields(stats)})

    def make_body() -> str:
        entries = [make_entry() for _ in range(rng.randrange(4))]
        document = fuzz_fields(
            {"picks" if feed is PICKS else "elements": entries, "note": {"a": [1]}}
        )
        text = json.dumps(document, indent=rng.choice([None, 1]), ensure_ascii=False)
        offset = rng.randrange(len(text))
        mutated_bodies = [
            text[:offset],
            text[:offset]
            + rng.choice(['"', ",", "}", "]", "\\", "\n", "0", ""])
            + text[offset + 1 :],
            text + rng.choice([text, "\n" + text, "x", " \r\n"]),
            text.replace("}", ",}", 1),
            text.replace(",", "", 1),
            text.replace('"bonus"', '"minutes"').replace('"position"', '"element"'),
            text.replace("threat", r"thre\u0061t").replace("element", r"elem\u0065nt"),
            text.replace("[", "[null,", 1),
        ]
        return rng.choice(mutated_bodies) if rng.random() < 0.3 else text

    wide_stats_body = json.dumps(numbers({1: 2}, **{f"stat_{i}": i for i in range(99)}))
    return [
        None,
        "",
        wide_stats_body,
        *map(json.dumps, EDGE_CASE_VALUES),
        *(make_body() for _ in range(count)),
    ]


def normalize_row(row) -> dict:
    """Convert a row to a dict, dropping empty and null stat maps since both mean no extra stats."""
    record = row.asDict()
    indexed_stats = enumerate(record.get("other_stats_list") or [])
    return record | {
        "other_stats_list": {i: stats for i, stats in indexed_stats if stats}
    }


@pytest.mark.parametrize(
    "feed", [LIVE, OPEN_LIVE, PICKS], ids=lambda feed: type(feed).__name__
)
def test_batch_decoding_matches_row_wise_decoding(spark, feed, monkeypatch):
    monkeypatch.setattr("touchline.sources.columnar.BYTES_PER_READ", 20_000)
    bodies_df = spark.createDataFrame(
        enumerate(generate_bodies(feed, 3000)), "fetch_id bigint, body string"
    )
    row_wise_df = feed.decode(bodies_df).drop("body", "document")
    batched_df = decode_in_batches(feed, bodies_df)
    assert batched_df.dtypes == row_wise_df.dtypes
    for actual, expected in zip(
        batched_df.collect(), row_wise_df.collect(), strict=True
    ):
        assert normalize_row(actual) == normalize_row(expected)


@pytest.mark.parametrize("feed", [OPEN_LIVE, PICKS], ids=lambda feed: feed.name)
def test_only_irregular_bodies_use_fallback_parser(league, feed, monkeypatch):
    league.live(1, numbers({1: 3, 2: None}, threat="1.5", influence="", starts=1))
    league.live(
        2, json.dumps({"elements": [{"stats": {}, "why": [{}], "id": 1}]}, indent=2)
    )
    league.live(3, "<html>")
    league.picks(7, 1, {"entry_history": {"rank": None}, **squad(1, 2)})
    league.picks(7, 2, json.dumps(squad(1), indent=2, sort_keys=True))
    league.picks(7, 3, "<html>")
    restrict_fallback_parser(monkeypatch, "<html>")
    (current_df,), rejected_df = validate_feeds(league.landing(), feed)
    assert values(current_df, "gameweek", "id_list") == [(1, [1, 2]), (2, [1])]
    assert values(rejected_df, "gameweek", "reason") == [(3, "not_json")]


def test_refresh_filters_to_listed_seasons_without_shuffling_bodies(
    league, tmp_path, monkeypatch
):
    league.bootstrap(roster(player(1)))
    league.bootstrap(roster(player(1)), season=2)
    monkeypatch.setitem(refresh.STAGES, "snapshot", mock_stage := Mock())
    environment = Environment(str(tmp_path / "store"), "unused")
    with disable_partition_coalescing(league.spark):
        refresh.refresh_seasons(league.landing(), environment, stop_after="snapshot")
        filtered_landing = mock_stage.call_args.args[0].landing
        for feed in (BOOTSTRAP, LIVE, FIXTURES):
            assert "Exchange hashpartitioning" not in explain_plan(
                filtered_landing.responses(feed)
            )
        assert values(filtered_landing.responses(BOOTSTRAP), "season_id") == [(1,)]
