"""Tests for response validation and current response selection. Malformed bodies are synthetic."""

import json
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.comparing import values
from tests.league import numbers, make_pick, squad
from touchline.functions.documents import is_json
from touchline.functions.gameweeks import gameweek_from_key
from touchline.operators.stats import get_stat_lines
from touchline.sources.feeds import BOOTSTRAP, FEEDS, FIXTURES, LIVE, OPEN_LIVE, PICKS

INVALID_JSON = [
    None,
    "",
    " \n",
    "<html>",
    '{"picks": [',
    "{} trailing",
    "{}{}",
    "{},{}",
    "[]]",
    "[1,]",
    '1,"key":2',
    "{'key': 1}",
    "{key: 1}",
    '{"key": NaN}',
    '{"key": 01}',
    '{"key": "line\nbreak"}',
    "{} // remark",
    '[]],"closed":true} junk',
    '[]],"seal":42} junk',
]


def decoded(spark, feed, bodies, column="fault") -> dict:
    bodies_df = spark.createDataFrame([(body,) for body in bodies], "body string")
    return dict(feed.decode(bodies_df).select("body", column).collect())


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_malformed_bodies_are_flagged_as_not_json(spark, feed):
    assert decoded(spark, feed, INVALID_JSON) == dict.fromkeys(INVALID_JSON, "not_json")


def test_json_validation_matches_python_on_fuzzed_bodies(spark):
    rng = Random(1)
    valid_body = json.dumps({"note": 'say "hi"', **squad(1, None)})
    expected = {}
    for _ in range(3000):
        start = rng.randrange(len(valid_body))
        stop = start + rng.choice((0, 1, 2, 30, 300))
        body = (
            valid_body[:start] + rng.choice(["", *'{}[]",:\\1 x']) + valid_body[stop:]
        )
        try:
            json.loads(body)
            expected[body] = None
        except ValueError:
            expected[body] = "not_json"
    assert decoded(spark, PICKS, expected) == expected
    bodies_df = spark.createDataFrame([(body,) for body in expected], "body string")
    assert dict(bodies_df.select("body", is_json(col("body"))).collect()) == {
        body: fault is None for body, fault in expected.items()
    }


@pytest.mark.parametrize(
    "feed, expected",
    [
        (
            BOOTSTRAP,
            {'{"elements": [], "teams": []}': None, '{"teams": []}': "wrong_shape"},
        ),
        (
            BOOTSTRAP,
            {'{"elements": [], "teams": {}}': "wrong_shape", "[]": "wrong_shape"},
        ),
        (LIVE, {'{"elements": [{}]}': None, '{"elements": []}': "unplayed"}),
        (
            LIVE,
            {'[{"elements": [{}]}]': "wrong_shape", '{"elements": ""}': "wrong_shape"},
        ),
        (FIXTURES, {"[]": None, " [\n{}\n] ": None, '{"team_h": 1}': "wrong_shape"}),
    ],
)
def test_rejects_json_with_schema_mismatch(spark, feed, expected):
    expected = {
        **expected,
        **dict.fromkeys(["null", '"busy"', '{"detail": 1}'], "wrong_shape"),
    }
    assert decoded(spark, feed, expected) == expected


def test_rejects_live_response_with_invalid_metric(spark):
    valid_metrics = [None, "", "7", "-0.40", "+1.", ".5"]
    invalid_metrics = [
        "n/a",
        "-",
        ".",
        "1,5",
        "1;5",
        "7;",
        " 7",
        "7\n",
        "1.2.3",
        "NaN",
        "1d",
        "9" * 400,
    ]
    expected = {
        json.dumps(numbers({1: 0, 2: 0}, threat=text)): (
            None if text in valid_metrics else "bad_metric"
        )
        for text in valid_metrics + invalid_metrics
    }
    assert decoded(spark, LIVE, expected) == expected


def test_detects_invalid_metric_at_end_of_large_live_response(spark):
    valid_body = numbers(dict.fromkeys(range(30_000), 1), threat="1.5")
    invalid_body = {
        "elements": [*valid_body["elements"], {"id": 0, "stats": {"threat": "n/a"}}]
    }
    faults = decoded(spark, LIVE, [json.dumps(valid_body), json.dumps(invalid_body)])
    assert (faults[json.dumps(valid_body)], faults[json.dumps(invalid_body)]) == (
        None,
        "bad_metric",
    )


def test_extracts_undeclared_stats_regardless_of_name_position_or_escaping(spark):
    declared_stats = [("minutes", 90), ("threat", "1.5"), ("bonus", None)]
    expected = {json.dumps(numbers({1: 0}, **dict(declared_stats))): []}
    for key, position, indent in product(
        ("id", "stats", "minutes2", ""), range(4), (None, 1)
    ):
        stats = dict([*declared_stats[:position], (key, 1), *declared_stats[position:]])
        body = json.dumps(
            {"elements": [{"stats": {}}, {"stats": stats, "id": 1}]}, indent=indent
        )
        expected[body] = expected[body.replace("stats", r"st\u0061ts")] = [
            {},
            {key: "1"},
        ]
    assert decoded(spark, OPEN_LIVE, expected, "other_stats_list") == expected


def test_squad_is_valid_only_if_all_picks_are_valid(spark):
    def make_pick_without(key):
        return {name: value for name, value in make_pick(2).items() if name != key}

    cases = {
        "ok": [
            {"picks": [make_pick(1), make_pick(None, position=None, multiplier=None)]}
        ],
        "no_picks": [
            {"detail": "x"},
            "text",
            None,
            [],
            [squad(1)],
            {"picks": None},
            {"picks": ""},
        ],
        "empty": [{"picks": []}],
        "bad_pick": [
            {"picks": [make_pick(1), invalid_pick]}
            for invalid_pick in (
                None,
                make_pick(2, captain=None),
                make_pick(2, vice=None),
                *map(make_pick_without, make_pick(2)),
            )
        ],
    }
    expected = {
        json.dumps(body): status for status, bodies in cases.items() for body in bodies
    }
    assert decoded(spark, PICKS, expected, "verdict") == expected


def test_latest_valid_response_is_current_regardless_of_ingestion_time(league):
    league.live(1, numbers({1: 1}), at=2)
    latest_response = league.live(1, numbers({1: 2}), at=2)
    league.rows[LIVE.table].append(latest_response)
    league.live(1, numbers({1: 3}), at=1, landed=99)
    league.live(1, numbers({1: 4}, threat="n/a"), at=3)
    league.live(1, {"elements": []}, at=4)
    stat_lines_df = get_stat_lines(league.landing().current(LIVE))
    assert values(stat_lines_df, "total_points", "fetch_id") == [
        (2, latest_response["fetch_id"])
    ]


def test_parses_only_canonical_gameweek_keys(spark):
    expected = {
        "1": 1,
        "38": 38,
        **dict.fromkeys([None, "", "0", "39", "07", " 7", "7.0", "gw7"]),
    }
    keys_df = spark.createDataFrame([(key,) for key in expected], "key string")
    assert (
        dict(keys_df.select("key", gameweek_from_key(col("key"))).collect()) == expected
    )
