"""Test that a refresh avoids unnecessary per-value and per-file work. Payloads are synthetic."""

import json
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import from_json, lit

from tests.comparing import values
from tests.league import numbers, player, roster
from touchline.game import COUNTS, METRICS, STATS
from touchline.plans.publish import publish
from touchline.plans.summary import rebuild_summary
from touchline.sources.feeds import LIVE, OPEN_LIVE

VALID_STATS = dict.fromkeys(COUNTS, 4) | dict.fromkeys(METRICS, "1.5")


def get_columns_with_min_max_stats(directory: str) -> set[str]:
    (file,) = Path(directory).rglob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    return {
        col["path_in_schema"] for col in columns if (col["statistics"] or {}).get("max")
    }


def test_declared_stats_are_not_parsed_twice(spark):
    body = lit(json.dumps(numbers({7: 3}, threat="1.5", minutes=90, starts=1)))
    (stripped_body,) = spark.range(1).select(OPEN_LIVE.without_declared(body)).first()
    assert json.loads(stripped_body) == {
        "elements": [{"id": 7, "stats": {"starts": 1}}]
    }


def test_undeclared_stats_match_full_parse(spark):
    rng = Random(1)
    nested = {"stats": {"minutes": 1, "bonus": 2}}
    edge_cases = [
        1,
        -2.5e30,
        None,
        True,
        "",
        "a,}{$1",
        '"stats":{"bonus":1}',
        [1, 2],
        nested,
        [nested],
    ]

    def make_entry() -> dict:
        stats = [item for item in VALID_STATS.items() if rng.random() < 0.95]
        stats += [
            (name, rng.choice(edge_cases))
            for name in rng.sample(["x", "stats", "}"], 2)
        ]
        if rng.random() < 0.5:
            rng.shuffle(stats)
        return {"id": 1, "stats": dict(stats), "explain": rng.choice(edge_cases)}

    bodies = [
        (
            json.dumps(
                {"elements": [make_entry(), make_entry()]}, indent=rng.choice([None, 1])
            ),
        )
        for _ in range(500)
    ]
    parsed = from_json("body", "elements array<struct<stats: map<string, string>>>")
    decoded_df = OPEN_LIVE.decode(spark.createDataFrame(bodies, "body string"))
    for actual, all_stats in decoded_df.select(
        "other_stats_list", parsed["elements"]["stats"]
    ).collect():
        assert actual == [
            {key: stats[key] for key in stats.keys() - STATS} for stats in all_stats
        ]


def test_fast_path_detects_all_invalid_metrics(spark):
    inputs = [
        None,
        7,
        "",
        "7",
        "-0.4",
        ".5",
        "1.",
        ".",
        "x",
        "1,5",
        "1.2.3",
        "9" * 309,
        {},
        "1\n",
    ]
    cases = [VALID_STATS | {metric: value} for metric in METRICS for value in inputs]
    bodies = [
        json.dumps({"elements": [{"stats": VALID_STATS}, {"stats": stats}]})
        for stats in cases
    ]
    for old, new in (
        ("threat", r"thre\u0061t"),
        ('": ', '" : '),
        ("}}]", ', "threat": "x"}}]'),
    ):
        bodies += [body.replace(old, new) for body in bodies]
    df = spark.createDataFrame([(body,) for body in bodies], "body string")
    actual, expected = (
        values(feed.decode(df), "body", "fault") for feed in (OPEN_LIVE, LIVE)
    )
    assert actual == expected and {fault for _, fault in expected} == {
        None,
        "bad_metric",
    }


def test_writes_min_max_stats_only_for_keys_and_one_file_per_season(league, warehouse):
    league.bootstrap(roster(player(1), player(2, team=2)))
    league.live(1, numbers({1: 3, 2: 5, 3: None}))
    rebuild_summary(league.landing(), warehouse)
    publish(warehouse)

    assert get_columns_with_min_max_stats(warehouse.summary.path) == {
        "season_id",
        "gameweek",
        "version",
    }
    assert get_columns_with_min_max_stats(warehouse.published.folder) == {
        "gameweek",
        "id",
    }
    assert len(list(Path(warehouse.published.folder).rglob("season_id=1/*"))) == 1
    for df in (warehouse.summary.read(), warehouse.spark.table(warehouse.season_table)):
        assert values(df.where("team_name = 'Birch' AND total_points > 4"), "id") == [
            (2,)
        ]
        assert values(df.where("team_name IS NULL AND total_points IS NULL"), "id") == [
            (3,)
        ]
