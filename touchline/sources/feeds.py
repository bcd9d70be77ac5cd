"""Request keys, body schemas and validation rules for the service's four feeds.

Decoding keeps one row per response. The live and picks feeds are *packed*: each field of their
entries becomes an array column named `<field>_list`. Packed rows are a fraction of the size of the
JSON, and Spark prunes unused array columns before the first shuffle.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    flatten,
    from_json,
    isnull,
    lit,
    map_filter,
    regexp_replace,
    size,
    transform,
    try_element_at,
    when,
)

from touchline.functions.documents import with_document
from touchline.functions.values import all_decimal, flags_to_ints, parse_metrics
from touchline.game import COUNTS, METRICS, STATS

# Fault codes for unusable responses. `UNPLAYED` is the only one that is not a data error.
NOT_JSON = "not_json"
WRONG_SHAPE = "wrong_shape"
BAD_METRIC = "bad_metric"
UNPLAYED = "unplayed"

# The `verdict` of a picks response that contains a valid squad.
SQUAD_OK = "ok"

REQUEST_TYPES = {
    "season_id": "bigint",
    "manager_id": "bigint",
    "gameweek": "int",
    "event": "int",
}


class Feed(ABC):
    """Base class that defines the schema and decoding of one response type."""

    name: str
    table: str
    request: list[str]
    body_schema: str

    @property
    def request_schema(self) -> str:
        """The DDL schema of the request key columns."""
        return ", ".join(f"{column} {REQUEST_TYPES[column]}" for column in self.request)

    @property
    def schema(self) -> str:
        """The DDL schema of a landed response."""
        response_fields = "fetched_at timestamp, landed_at timestamp, body string"
        return f"fetch_id bigint, {self.request_schema}, {response_fields}"

    def decode(self, responses: DataFrame) -> DataFrame:
        """Add the parsed `document`, its content columns and `fault` (null for usable rows)."""
        fault = when(~col("is_json"), NOT_JSON).otherwise(self._fault())
        parsed = with_document(responses, col("body"), self.body_schema)
        return parsed.withColumns({"fault": fault, **self._contents()}).drop("is_json")

    def request_labels(self) -> list[Column]:
        """Return `feed`, `season_id`, `gameweek` and `manager_id` columns for multi-feed tables."""
        gameweek = next(
            (name for name in ("gameweek", "event") if name in self.request), "NULL"
        )
        manager = "manager_id" if "manager_id" in self.request else "NULL"
        return [
            lit(self.name).alias("feed"),
            col("season_id"),
            expr(gameweek).cast("int").alias("gameweek"),
            expr(manager).cast("bigint").alias("manager_id"),
        ]

    @abstractmethod
    def _fault(self) -> Column:
        """Return the fault code for a body that is valid JSON, or null if it is usable."""

    @abstractmethod
    def _contents(self) -> dict[str, Column]:
        """Return the columns extracted from a usable document."""


class BootstrapFeed(Feed):
    """A snapshot of a season's players and teams."""

    name = "bootstrap"
    table = "bootstrap_responses"
    request = ["season_id"]
    body_schema = """struct<
        elements: array<struct<
            id: bigint, first_name: string, second_name: string,
            team: bigint, element_type: int, now_cost: int>>,
        teams: array<struct<id: bigint, name: string>>>"""

    def _fault(self) -> Column:
        return when(isnull("document.elements") | isnull("document.teams"), WRONG_SHAPE)

    def _contents(self) -> dict[str, Column]:
        return {"elements": col("document.elements"), "teams": col("document.teams")}


class FixturesFeed(Feed):
    """The matches of one event (the requested gameweek). Their order is significant."""

    name = "fixtures"
    table = "fixture_responses"
    request = ["season_id", "event"]
    body_schema = """array<struct<
        id: bigint, team_h: bigint, team_a: bigint, team_h_score: int, team_a_score: int>>"""

    def _fault(self) -> Column:
        return when(isnull("document"), WRONG_SHAPE)

    def _contents(self) -> dict[str, Column]:
        return {"matches": col("document")}


class LiveFeed(Feed):
    """Player statistics for one gameweek. One invalid metric makes the whole response unusable."""

    name = "live"
    table = "live_responses"
    request = ["season_id", "gameweek"]
    body_schema = (
        "struct<elements: array<struct<id: bigint, stats: struct<{}>>>>".format(
            ", ".join(
                f"{stat}: {'bigint' if stat in COUNTS else 'string'}" for stat in STATS
            )
        )
    )

    def _metric_texts(self) -> list[Column]:
        return [col(f"document.elements.stats.{metric}") for metric in METRICS]

    def _has_junk_metric(self) -> Column:
        return ~all_decimal(*self._metric_texts())

    def _fault(self) -> Column:
        return (
            when(isnull("document.elements"), WRONG_SHAPE)
            .when(size("document.elements") == 0, UNPLAYED)
            .when(self._has_junk_metric(), BAD_METRIC)
        )

    def _contents(self) -> dict[str, Column]:
        stats = col("document.elements.stats")
        return {
            "id_list": col("document.elements.id"),
            **{f"{count}_list": stats[count] for count in COUNTS},
            **{f"{metric}_list": parse_metrics(stats[metric]) for metric in METRICS},
        }


def _build_valid_stats_pattern() -> str:
    """Build a regex for consecutive declared statistics whose metrics are plain decimals or blank.

    Any order matches. Trying the declared order first avoids testing every name for every member.
    """
    count_pattern = r"[-+.\w]+"
    decimal_pattern = r'"[0-9]{1,308}+\.[0-9]*"'

    def build_member_pattern(name: str, value: str) -> str:
        return rf'"{name}":\s*{value}[,\s]*'

    in_order = "".join(
        build_member_pattern(stat, count_pattern if stat in COUNTS else decimal_pattern)
        for stat in STATS
    )
    any_count = build_member_pattern(f"(?:{'|'.join(COUNTS)})", count_pattern)
    any_metric = build_member_pattern(
        f"(?:{'|'.join(METRICS)})", f'(?:{decimal_pattern}|"[0-9]{{0,308}}+"|null)'
    )
    return f"(?:{in_order})?+(?:{any_count}|{any_metric})*+"


class OpenLiveFeed(LiveFeed):
    """The live feed plus `other_stats_list`, which holds a map of undeclared statistics per entry.

    One regex pass strips the valid declared statistics from a body. Only the short `remainder` is
    then checked for invalid metrics and reparsed for undeclared keys. Bodies with escape sequences
    skip this optimization, because the regex could miss an escaped key.
    """

    _OPENING = r'"stats"\s*:\s*\{\s*'

    # Preserve everything from the first nested object on, since it may have its own "stats" key.
    _KEPT = r'((?:[^{}"]+|"[^"]*")*+(?s:\{.*)?)'

    def decode(self, responses: DataFrame) -> DataFrame:
        """Decode like `Feed.decode`, sharing one regex pass between validation and extraction."""
        with_remainder = responses.withColumn(
            "remainder", self.without_declared(col("body"))
        )
        return super().decode(with_remainder).drop("remainder")

    def without_declared(self, body: Column) -> Column:
        """Strip the leading valid declared statistics from the stats objects in `body`."""
        return regexp_replace(
            body,
            self._OPENING + _build_valid_stats_pattern() + self._KEPT,
            '"stats":{$1',
        )

    def _has_junk_metric(self) -> Column:
        needs_validation = (
            col("remainder").rlike(f'"(?:{"|".join(METRICS)})"') | self._is_escaped()
        )
        return when(needs_validation, super()._has_junk_metric()).otherwise(False)

    def _is_escaped(self) -> Column:
        return col("remainder").contains("\\")

    def _contents(self) -> dict[str, Column]:
        needs_parsing = col("remainder").rlike(f'{self._OPENING}"') | self._is_escaped()
        json_text = when(self._is_escaped(), col("body")).otherwise(col("remainder"))
        entries = from_json(
            json_text, "elements array<struct<stats: map<string, string>>>"
        )["elements"]
        undeclared = transform(
            entries["stats"],
            lambda stats: map_filter(stats, lambda key, _: ~key.isin(*STATS)),
        )
        other_stats = when(needs_parsing, undeclared).otherwise(array())
        return {**super()._contents(), "other_stats_list": other_stats}


class RawLiveFeed(LiveFeed):
    """The live feed with each entry's statistics as a map of raw strings in `sent_list`."""

    body_schema = (
        "struct<elements: array<struct<id: bigint, stats: map<string, string>>>>"
    )

    def _metric_texts(self) -> list[Column]:
        def extract_metrics(stats: Column) -> Column:
            return array(*(try_element_at(stats, lit(metric)) for metric in METRICS))

        return [flatten(transform("document.elements.stats", extract_metrics))]

    def _contents(self) -> dict[str, Column]:
        entries = col("document.elements")
        return {"id_list": entries["id"], "sent_list": entries["stats"]}


class PicksFeed(Feed):
    """A manager's squad for one gameweek.

    Any JSON value is usable, because an error object retracts an earlier squad. `verdict` indicates
    whether the response contains a valid squad; one bad pick invalidates the whole squad.
    """

    name = "picks"
    table = "picks_responses"
    request = ["season_id", "manager_id", "gameweek"]
    body_schema = """struct<picks: array<struct<
        element: bigint, position: int, multiplier: int,
        is_captain: boolean, is_vice_captain: boolean>>>"""

    # Null values are allowed but missing keys are not. A struct parses both as null, so the few
    # bodies that contain a null are reparsed as maps.
    _VERDICT = f"""CASE
        WHEN document.picks IS NULL THEN 'no_picks'
        WHEN size(document.picks) = 0 THEN 'empty'
        WHEN exists(document.picks, p -> p.is_captain IS NULL OR p.is_vice_captain IS NULL)
            THEN 'bad_pick'
        WHEN NOT exists(
            document.picks, p -> p.element IS NULL OR p.position IS NULL OR p.multiplier IS NULL)
            THEN '{SQUAD_OK}'
        WHEN forall(
            from_json(body, 'picks array<map<string, string>>').picks,
            p -> size(array_except(array('element', 'position', 'multiplier'), map_keys(p))) = 0)
            THEN '{SQUAD_OK}'
        ELSE 'bad_pick'
    END"""

    def _fault(self) -> Column:
        return lit(None).cast("string")

    def _contents(self) -> dict[str, Column]:
        picks = col("document.picks")
        return {
            "verdict": expr(self._VERDICT),
            "id_list": picks["element"],
            "my_team_position_list": picks["position"],
            "multiplier_list": picks["multiplier"],
            "is_captain_list": flags_to_ints(picks["is_captain"]),
            "is_vice_captain_list": flags_to_ints(picks["is_vice_captain"]),
        }


BOOTSTRAP = BootstrapFeed()
LIVE = LiveFeed()
OPEN_LIVE = OpenLiveFeed()
RAW_LIVE = RawLiveFeed()
FIXTURES = FixturesFeed()
PICKS = PicksFeed()

FEEDS = (BOOTSTRAP, LIVE, FIXTURES, PICKS)
