"""Test query plan properties that matter at scale but would go unnoticed on small datasets."""

from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, spark_partition_id, when

from tests.comparing import assert_same_rows
from tests.league import season_timestamp, get_sample_data_dir, squad
from tests.settings import disable_partition_coalescing, settings
from touchline.catalog import QUERIES
from touchline.operators.skew import adaptive_skew_join, tiled_join
from touchline.operators.stats import get_stat_lines_with_points
from touchline.quality.worklists import build_cutoffs_at, stale_since
from touchline.sources.feeds import FEEDS, FIXTURES, LIVE, PICKS
from touchline.sources.landing import Landing


@pytest.fixture
def landing(spark):
    return Landing.of(spark, get_sample_data_dir("sf0.001"))


def explain_plan(df, mode="simple") -> str:
    output = StringIO()
    with settings(df.sparkSession, debug_maxToStringFields=999), redirect_stdout(
        output
    ):
        df.explain(mode=mode)
    return output.getvalue()


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_parses_body_once_and_partially_deduplicates_before_shuffle(landing, feed):
    plan = explain_plan(landing.current(feed))
    assert plan.count("from_json(StructField(items") == 1
    assert (
        "row_number(), 1, Partial"
        in plan.split("Exchange hashpartitioning(season_id")[1]
    )


def test_unused_stats_are_pruned_before_shuffle(landing):
    nodes = explain_plan(
        get_stat_lines_with_points(landing.current(LIVE)), "formatted"
    ).split("\n\n")
    (shuffle,) = (node for node in nodes if "hashpartitioning(season_id" in node)
    assert "total_points_list" in shuffle
    assert not any(
        unused in shuffle for unused in ("body", "wrapped", "minutes", "threat")
    )


def test_gameweek_filter_is_pushed_down_to_scan(landing):
    filtered_df = get_stat_lines_with_points(landing.current(LIVE)).where(
        col("gameweek").isin(3, 4)
    )
    assert "In(gameweek, [3,4])" in explain_plan(filtered_df, "formatted")


@pytest.mark.parametrize(
    "limit, join", [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_gameweek_keys_are_broadcast_only_within_limit(
    spark, league, monkeypatch, limit, join
):
    monkeypatch.setattr("touchline.sources.landing.MOST_BROADCAST_GAMEWEEKS", limit)
    keys_df = spark.createDataFrame([(1, 3), (2, 20)], "season_id bigint, gameweek int")
    for event in range(1, 44):
        league.fixtures(event, [])
    fixtures = league.landing().for_gameweeks(keys_df).responses(FIXTURES)
    assert join in explain_plan(fixtures) and "In(event, [" in explain_plan(
        fixtures, "formatted"
    )
    assert {row.event for row in fixtures.collect()} == {4, 5, 6, 7, 8}


def test_gameweek_keys_are_broadcast_as_one_row_per_season(spark, league, monkeypatch):
    monkeypatch.setattr("touchline.sources.landing.MOST_BROADCAST_GAMEWEEKS", 2)
    keys_df = spark.createDataFrame(
        [(1, 1), (1, 3), (2, 2)], "season_id bigint, gameweek int"
    )
    for gameweek in (1, 2, 3):
        league.live(gameweek, {})
    live = league.landing().for_gameweeks(keys_df).responses(LIVE)
    assert "SortMergeJoin" not in explain_plan(live)
    assert sorted(row.gameweek for row in live.collect()) == [1, 3]


def test_other_managers_picks_are_dropped_before_parsing(landing):
    plan = explain_plan(landing.only_my_picks().current(PICKS))
    assert plan.index("LeftSemi") > plan.rindex("from_json")


def test_other_managers_picks_are_dropped_without_a_shuffle(league):
    league.season(2, my_manager=8)
    for manager in (7, 8):
        league.picks(manager, 1, squad(1), season=2)
    with disable_partition_coalescing(league.spark):
        my_picks_df = league.landing().only_my_picks().responses(PICKS)
        assert "Exchange hashpartitioning" not in explain_plan(my_picks_df)
        assert [row.manager_id for row in my_picks_df.collect()] == [8]


@pytest.mark.parametrize(
    "name, tables",
    [
        ("manager_gameweek_scores", 2),
        ("my_squad_performance", 3),
        ("holding_spells", 2),
        ("player_ownership", 1),
        ("manager_activity_cohorts", 1),
        ("fixture_reschedules", 1),
        ("stats_key_drift", 1),
        ("player_net_transfers", 2),
    ],
)
def test_reports_scan_each_table_once_and_stay_in_the_jvm(spark, landing, name, tables):
    plan = explain_plan(QUERIES[name](spark, landing))
    assert plan.count("FileScan") == tables
    for node in (
        "Python",
        "Pandas",
        "Arrow",
        "Cartesian",
        "NestedLoop",
        "SinglePartition",
    ):
        assert node not in plan


def test_nearest_neighbour_search_scans_each_table_once_without_pairwise_join(
    spark, landing
):
    plan = explain_plan(QUERIES["similar_players"](spark, landing))
    assert (plan.count("FileScan"), plan.count("Join ")) == (2, 1)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "SinglePartition")
    )


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        key, sha2(col("id").cast("string"), 256)
    )
    counts_df = spark.range(60_000).groupBy((col("id") + 0).alias("key")).count()
    with settings(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive_forceOptimizeSkewedJoin=False,
        adaptive_advisoryPartitionSizeInBytes="200k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="200k",
        adaptive_skewJoin_skewedPartitionFactor=2,
    ):
        joined = adaptive_skew_join(
            skewed_df.toDF("key", "text"), counts_df, ["key"], "left"
        )
        result = (
            joined.groupBy("key")
            .agg(F.max("text"), F.sum("count"))
            .where("`sum(count)` > 1")
        )
        assert [row[-1] for row in result.collect()] == [20_000]
        assert "skew=true" in explain_plan(result)


def test_tiled_join_distributes_hot_key_pairs_across_partitions(spark):
    members = spark.range(0, 300, 1, 1).select(lit(1).alias("key"), "id")
    pairs = tiled_join(
        members, members.toDF("key", "other"), ["key"], "id", tile_size=5
    )
    row_counts = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == pairs.distinct().count() == 300 * 300
    assert max(row_counts) < sum(row_counts) / 3


def test_results_are_independent_of_session_config(spark, landing):
    def build_queries():
        yield stale_since(landing, build_cutoffs_at(landing, season_timestamp(184)))
        for name in ("squad_validation", "transfer_payoff", "double_blank_calendar"):
            yield QUERIES[name](spark, landing)

    baseline = [df.toArrow() for df in build_queries()]
    with settings(
        spark,
        ansi_enabled=False,
        adaptive_enabled=False,
        autoBroadcastJoinThreshold=-1,
        session_timeZone="Pacific/Auckland",
    ):
        for df, expected in zip(build_queries(), baseline, strict=True):
            assert_same_rows(df, expected)


@pytest.fixture
def squads_for_twenty_tasks(league, monkeypatch):
    monkeypatch.setattr(
        "touchline.operators.skew.UNPACKED_ROWS_PER_TASK", 150, raising=False
    )
    for manager in range(200):
        league.picks(manager, 1, squad(*range(15)))
    return league.landing()


def test_holding_spells_partition_count_scales_with_input(
    spark, squads_for_twenty_tasks
):
    spells = QUERIES["holding_spells"](spark, squads_for_twenty_tasks)
    row_counts = [
        row["count"] for row in spells.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 3000 and len(row_counts) == 20


def test_player_ownership_partition_count_scales_with_input(
    spark, squads_for_twenty_tasks
):
    shares = QUERIES["player_ownership"](spark, squads_for_twenty_tasks)
    assert (
        ", 20), REPARTITION_BY_NUM"
        in explain_plan(shares).rpartition("partial_count")[2]
    )
    assert [(row.owners, row.squads) for row in shares.collect()] == [(200, 200)] * 15
