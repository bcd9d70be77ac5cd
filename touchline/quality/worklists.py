"""Identify requests to refetch and stale gameweeks to recompute."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_max,
    bool_or,
    coalesce,
    col,
    collect_list,
    equal_null,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    sha2,
    struct,
    when,
)

from touchline.functions.arrays import lookup
from touchline.functions.gameweeks import ascending_sequence
from touchline.functions.values import zero_if_null
from touchline.game import GAMEWEEK_KEY, HORIZON, LAST_GAMEWEEK, MANAGER_KEY
from touchline.operators.players import build_player_dimension
from touchline.operators.responses import (
    get_latest_responses,
    build_request_log,
    usable,
)
from touchline.operators.schedule import explode_lookahead
from touchline.operators.skew import adaptive_skew_join
from touchline.operators.stats import collect_played_gameweeks
from touchline.operators.unions import union_by_name
from touchline.sources.feeds import BOOTSTRAP, FIXTURES, LIVE, PICKS, UNPLAYED, Feed
from touchline.sources.landing import Landing, Source
from touchline.storage.scratch import checkpoint


def refetch_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Return the required requests that have no valid response, with their attempt counts."""
    landing = Landing.of(spark, source)
    live_log = checkpoint(build_request_log(landing.decoded(LIVE), LIVE))
    seasons = landing.table("seasons").select("season_id")
    progress = seasons.join(
        collect_played_gameweeks(live_log.where("answered")), "season_id", "left"
    )
    last_played = zero_if_null(array_max("played"))
    last_event = least(last_played + HORIZON, lit(LAST_GAMEWEEK))
    gameweeks = progress.select(
        "season_id", explode(ascending_sequence(1, last_played)).alias("gameweek")
    )
    events = progress.select(
        "season_id", explode(ascending_sequence(1, last_event)).alias("event")
    )

    def get_request_log(feed: Feed) -> DataFrame:
        return build_request_log(landing.decoded(feed), feed)

    unanswered = {
        BOOTSTRAP: _find_unanswered_requests(seasons, get_request_log(BOOTSTRAP)),
        LIVE: _find_unanswered_requests(gameweeks, live_log).where(
            ~col("last_fault").eqNullSafe(UNPLAYED)
        ),
        FIXTURES: _find_unanswered_requests(events, get_request_log(FIXTURES)),
        PICKS: _find_unanswered_picks(progress, get_request_log(PICKS)),
    }
    return union_by_name(
        df.select(
            *feed.request_labels(),
            zero_if_null("attempts").alias("attempts"),
            "last_attempt",
        )
        for feed, df in unanswered.items()
    )


def _find_unanswered_requests(required: DataFrame, request_log: DataFrame) -> DataFrame:
    return required.join(request_log, required.columns, "left").where(
        ~col("answered").eqNullSafe(True)
    )


def _find_unanswered_picks(progress: DataFrame, request_log: DataFrame) -> DataFrame:
    """Find played gameweeks with no valid response, between a manager's first and last request."""
    failure = when(~col("answered"), struct("gameweek", "attempts", "last_attempt"))
    managers = request_log.groupBy(*MANAGER_KEY).agg(
        sequence(F.min("gameweek"), F.max("gameweek")).alias("active"),
        collect_list(when(col("answered"), col("gameweek"))).alias("answered"),
        collect_list(failure).alias("failures"),
    )
    missing = array_except(array_intersect("active", "played"), "answered")
    return (
        adaptive_skew_join(managers, progress, ["season_id"])
        .withColumn("gameweek", explode(missing))
        .withColumn("failure", lookup("failures.gameweek", "failures", col("gameweek")))
        .select(*PICKS.request, "failure.attempts", "failure.last_attempt")
    )


def build_cutoffs_at(landing: Landing, cutoff: datetime) -> DataFrame:
    """Assign the same cutoff timestamp (`cut`) to every season that has live responses."""
    seasons = landing.responses(LIVE).select("season_id").distinct()
    return seasons.withColumn("cut", lit(cutoff))


def stale_since(landing: Landing, cutoffs: DataFrame) -> DataFrame:
    """Return played gameweeks whose inputs changed since the season's cutoff, with change flags.

    `cutoffs` has one `cut` timestamp per season. For a season without one, every response is new.
    """
    landing = landing.only_my_picks()
    live, picks, fixtures = (
        _detect_changes(landing, feed, cutoffs) for feed in (LIVE, PICKS, FIXTURES)
    )
    lookahead = explode_lookahead(fixtures.where("fixtures_changed"))
    flags = [
        "is_new",
        "live_changed",
        "picks_changed",
        "fixtures_changed",
        "players_changed",
    ]
    return (
        live.join(picks.select(*GAMEWEEK_KEY, "picks_changed"), GAMEWEEK_KEY, "left")
        .join(
            lookahead.select(*GAMEWEEK_KEY, "fixtures_changed").distinct(),
            GAMEWEEK_KEY,
            "left",
        )
        .join(_find_changed_snapshots(landing, cutoffs), "season_id", "left")
        .fillna(False, flags)
        .where(greatest(*flags))
        .select(*GAMEWEEK_KEY, *flags)
    )


def _with_seen_flag(responses: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add a `seen` flag for responses that landed before the last run's cutoff."""
    seen = coalesce(col("landed_at") < col("cut"), lit(False))
    return adaptive_skew_join(responses, cutoffs, ["season_id"], "left").withColumn(
        "seen", seen
    )


def _detect_changes(landing: Landing, feed: Feed, cutoffs: DataFrame) -> DataFrame:
    """Compute `is_new` and `<feed>_changed` for each request's latest valid response body.

    One pass finds both the current and pre-cutoff responses, and only body hashes are shuffled.
    """
    version = struct("fetched_at", "fetch_id", sha2("body", 256).alias("digest"))
    versions = usable(landing.decoded(feed)).withColumn("version", version)
    digests = _with_seen_flag(versions, cutoffs).groupBy(*feed.request)
    digests = digests.agg(
        F.max("version")["digest"].alias("now"),
        F.max(when(col("seen"), col("version")))["digest"].alias("then"),
    )
    changed = (~equal_null("now", "then")).alias(f"{feed.name}_changed")
    return digests.select(*feed.request, isnull("then").alias("is_new"), changed)


def _find_changed_snapshots(landing: Landing, cutoffs: DataFrame) -> DataFrame:
    """Flag seasons whose player snapshot changed since the cutoff, comparing rows as multisets."""
    responses = _with_seen_flag(landing.usable(BOOTSTRAP), cutoffs)
    candidates = checkpoint(get_latest_responses(responses, ["season_id", "seen"]))
    current = build_player_dimension(get_latest_responses(candidates, ["season_id"]))
    previous = build_player_dimension(candidates.where("seen"))
    signed = current.withColumn("sign", lit(1)).union(
        previous.withColumn("sign", lit(-1))
    )
    count_diffs = signed.groupBy(*current.columns).agg(F.sum("sign").alias("surplus"))
    changed = bool_or(col("surplus") != 0).alias("players_changed")
    return count_diffs.groupBy("season_id").agg(changed)
