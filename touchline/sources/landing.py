"""The landing zone that every job reads: four response tables and three settings tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_distinct, explode

from touchline.functions.gameweeks import ascending_sequence
from touchline.game import GAMEWEEK_KEY, HORIZON
from touchline.operators.responses import current, usable
from touchline.operators.skew import (
    broadcast_if_small,
    broadcast_semi_join,
    adaptive_skew_join,
)
from touchline.sources.feeds import FEEDS, FIXTURES, LIVE, PICKS, Feed

# Selected gameweeks are broadcast as one array per season. This many full arrays take about 40 MB.
MOST_BROADCAST_GAMEWEEKS = 200_000

TABLE_SCHEMAS = {
    "seasons": "season_id bigint, title string, my_manager_id bigint",
    "mini_league_members": (
        "league_id bigint, season_id bigint, manager_id bigint, joined_at timestamp"
    ),
    "backfill_requests": (
        "request_id bigint, season_id bigint, gameweek_key string, requested_at timestamp"
    ),
    **{feed.table: feed.schema for feed in FEEDS},
}

_FEED_BY_TABLE = {feed.table: feed for feed in FEEDS}


class Landing:
    """The landed tables, each loaded lazily by `read_table(name)`."""

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self.spark = spark
        self.table = cache(read_table)

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Landing:
        """Open a directory of `<table>.parquet` datasets, or return a `Landing` unchanged."""
        if isinstance(source, Landing):
            return source

        def read_table(name: str) -> DataFrame:
            return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
                f"{source}/{name}.parquet"
            )

        return cls(spark, read_table)

    def responses(self, feed: Feed) -> DataFrame:
        """Return the feed's raw rows, including duplicates and malformed bodies."""
        return self.table(feed.table)

    def decoded(self, feed: Feed) -> DataFrame:
        """Return the landed rows with their decoded contents and `fault`."""
        return feed.decode(self.responses(feed))

    def usable(self, feed: Feed) -> DataFrame:
        """Return the decoded contents of all usable rows, including superseded and duplicate ones."""
        return usable(self.decoded(feed)).drop("body", "document")

    def current(self, feed: Feed) -> DataFrame:
        """Return the decoded contents of the latest usable response for each request."""
        return current(self.decoded(feed).drop("body", "document"), feed)

    def with_responses(self, read_responses: Callable[[Feed], DataFrame]) -> Landing:
        """Return a landing with the same settings tables and feeds from `read_responses`."""

        def read_table(name: str) -> DataFrame:
            return (
                read_responses(_FEED_BY_TABLE[name])
                if name in _FEED_BY_TABLE
                else self.table(name)
            )

        return Landing(self.spark, read_table)

    def where(self, condition: Column, *feeds: Feed) -> Landing:
        """Filter the responses of the given feeds, or of all feeds if none are given."""
        return self._narrowed(lambda df: df.where(condition), feeds)

    def only(self, requests: DataFrame, *feeds: Feed) -> Landing:
        """Semi-join responses with `requests`, so unmatched responses are never parsed."""

        def semi_join(df: DataFrame) -> DataFrame:
            return adaptive_skew_join(df, requests, requests.columns, "semi").select(
                *df.columns
            )

        return self._narrowed(semi_join, feeds)

    def for_gameweek_numbers(self, numbers: list[int]) -> Landing:
        """Filter live and picks to these gameweeks, and fixtures to the next `HORIZON` events.

        The filters are pushed down to the scans, so Parquet can skip non-matching data.
        """
        events = {
            number + offset for number in numbers for offset in range(1, HORIZON + 1)
        }
        filtered = self.where(col("gameweek").isin(numbers), LIVE, PICKS)
        return filtered.where(col("event").isin(events), FIXTURES)

    def for_gameweeks(self, gameweeks: DataFrame) -> Landing:
        """Filter like `for_gameweek_numbers`, using a DataFrame of gameweeks per season.

        With few seasons the gameweek arrays are broadcast; otherwise the bodies are shuffled.
        """
        season_count_expr = count_distinct("season_id")
        season_count, numbers = gameweeks.agg(
            season_count_expr, collect_set("gameweek")
        ).first()
        upcoming = ascending_sequence(col("gameweek") + 1, col("gameweek") + HORIZON)
        events = gameweeks.select("season_id", explode(upcoming).alias("event"))
        prefiltered = self.for_gameweek_numbers(numbers)
        if season_count > MOST_BROADCAST_GAMEWEEKS:
            return prefiltered.only(gameweeks.select(*GAMEWEEK_KEY), LIVE, PICKS).only(
                events, FIXTURES
            )
        return prefiltered._listed(gameweeks, "gameweek", LIVE, PICKS)._listed(
            events, "event", FIXTURES
        )

    def landed_before(self, cutoff: datetime) -> Landing:
        """Keep only responses that landed before `cutoff`."""
        return self.where(col("landed_at") < cutoff)

    def only_my_picks(self) -> Landing:
        """Filter picks to each season's configured `my_manager_id`."""
        my_managers = self.table("seasons").selectExpr(
            "season_id", "my_manager_id AS manager_id"
        )
        return self.only(broadcast_if_small(my_managers, my_managers.count()), PICKS)

    def _listed(self, requests: DataFrame, column: str, *feeds: Feed) -> Landing:
        """Filter like `only`, broadcasting the values of `column` as one array per season."""
        return self._narrowed(
            lambda df: broadcast_semi_join(df, requests, column), feeds
        )

    def _narrowed(
        self, apply_filter: Callable[[DataFrame], DataFrame], feeds: tuple[Feed, ...]
    ) -> Landing:
        def read_responses(feed: Feed) -> DataFrame:
            df = self.responses(feed)
            return apply_filter(df) if feed in (feeds or FEEDS) else df

        return self.with_responses(read_responses)


# The input to every query: a directory of landed tables, or an existing `Landing`.
Source = str | Landing
