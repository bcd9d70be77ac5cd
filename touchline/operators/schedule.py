"""Team schedules and opponents, derived from decoded fixtures responses.

The lookahead window is measured in gameweeks, not matches: a team with no match (blank gameweek)
keeps an empty slot, and a team with two (double gameweek) lists both opponents in one slot.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from touchline.functions.gameweeks import explode_gameweeks, ascending_sequence
from touchline.game import HORIZON, LAST_GAMEWEEK, TEAM_GAMEWEEK_KEY, TEAM_KEY
from touchline.operators.ranking import top_n_per_group

OPPONENT_SEPARATOR = ", "
OPPONENT_COLUMNS = [f"team_to_play_{offset}" for offset in range(1, HORIZON + 1)]


def explode_matches(fixtures: DataFrame) -> DataFrame:
    """Explode fixtures into one row per match, with `seq` as its position in the response."""
    exploded = fixtures.select(
        "season_id", "event", posexplode("matches").alias("seq", "match")
    )
    return exploded.select("season_id", "event", "seq", "match.*")


def explode_match_sides(fixtures: DataFrame) -> DataFrame:
    """Explode each match into a home row and an away row, dropping rows with a null `team_id`."""
    return _unpivot_sides(explode_matches(fixtures))


def _unpivot_sides(matches: DataFrame) -> DataFrame:
    def build_side(venue: str, team_col: str, opponent_col: str) -> Column:
        return struct(
            lit(venue).alias("venue"),
            col(team_col).alias("team_id"),
            col(opponent_col).alias("team_against_id"),
            col(f"{team_col}_score").alias("goals_for"),
            col(f"{opponent_col}_score").alias("goals_against"),
        )

    side_structs = array(
        build_side("home", "team_h", "team_a"), build_side("away", "team_a", "team_h")
    )
    sides = matches.select("season_id", "event", "seq", inline(side_structs))
    return sides.where(isnotnull("team_id"))


def deduplicate_matches(fixtures: DataFrame) -> DataFrame:
    """Deduplicate matches by id within each response, keeping the first occurrence."""

    def is_first_occurrence(match: Column, index: Column) -> Column:
        return match["id"].isNull() | (
            array_position("matches.id", match["id"]) == index + 1
        )

    return fixtures.withColumn("matches", F.filter("matches", is_first_occurrence))


def is_finished() -> Column:
    """Return a predicate that is true when a match side has an opponent and both scores."""
    return (
        isnotnull("team_against_id")
        & isnotnull("goals_for")
        & isnotnull("goals_against")
    )


def filter_finished(sides: DataFrame) -> DataFrame:
    """Keep only the sides of finished matches."""
    return sides.where(is_finished())


def get_distinct_results(fixtures: DataFrame) -> DataFrame:
    """Return both sides of each finished match, keeping the latest event for each match id."""
    finished = explode_matches(fixtures).dropna(
        subset=["team_h", "team_a", "team_h_score", "team_a_score"]
    )
    dedup_keys = ["season_id", "id", when(isnull("id"), struct("event", "seq"))]
    return _unpivot_sides(
        top_n_per_group(finished, dedup_keys, [desc("event"), "seq"], 1)
    )


def with_opponent_name(sides: DataFrame, teams: DataFrame) -> DataFrame:
    """Add the opponent's name as `team_to_play`, or null if it is unknown.

    `teams` must have one row per team.
    """
    names = teams.selectExpr(
        "season_id", "team_id AS team_against_id", "team_name AS team_to_play"
    )
    joined = sides.join(names, ["season_id", "team_against_id"], "left")
    return joined.select(*sides.columns, "team_to_play")


def aggregate_team_names(team_entries: DataFrame) -> DataFrame:
    """Return one row per team id, concatenating the names of duplicates (null if any is null)."""
    return team_entries.groupBy(*TEAM_KEY).agg(
        _concat_ordered_names("team_name").alias("team_name")
    )


def build_opponent_lists(named_sides: DataFrame) -> DataFrame:
    """Return one row per team and event it plays in, listing its opponents in match order.

    The list is null if any opponent name is missing, because a partial list would hide a match.
    """
    # Partition by team so this aggregation and `build_team_schedules` share one shuffle.
    by_event = named_sides.repartition(*TEAM_KEY).groupBy(
        "season_id", "event", "team_id"
    )
    return by_event.agg(_concat_ordered_names("team_to_play").alias("team_to_play"))


def explode_lookahead(df: DataFrame) -> DataFrame:
    """Replicate each row for the gameweeks that precede its `event` by `gw_to_play` = 1 to 5.

    This turns the range join `gameweek < event <= gameweek + 5` into an equi-join on `gameweek`.
    """
    return (
        df.withColumn("gw_to_play", explode(ascending_sequence(1, HORIZON)))
        .withColumn("gameweek", col("event") - col("gw_to_play"))
        .where(col("gameweek").between(1, LAST_GAMEWEEK))
    )


def is_at_offset(offset: int) -> Column:
    """Return a predicate for `explode_lookahead` rows that are exactly `offset` gameweeks ahead."""
    return col("gw_to_play") == offset


def build_team_schedules(opponent_lists: DataFrame) -> DataFrame:
    """Return one row per team with `schedule`, a map from event to opponent list."""
    schedule = map_from_entries(collect_list(struct("event", "team_to_play")))
    return opponent_lists.groupBy(*TEAM_KEY).agg(schedule.alias("schedule"))


def with_opponents(df: DataFrame) -> DataFrame:
    """Replace `schedule` with opponent columns for the five events after each row's `gameweek`."""
    opponent_exprs = {
        column: try_element_at("schedule", col("gameweek") + offset)
        for offset, column in enumerate(OPPONENT_COLUMNS, start=1)
    }
    return df.withColumns(opponent_exprs).drop("schedule")


def pivot_upcoming_opponents(opponent_lists: DataFrame) -> DataFrame:
    """Return the five opponent columns for each gameweek and team with an upcoming match.

    `complete` is true when every opponent in the lookahead window has a name.
    """
    upcoming_events = ascending_sequence(col("gameweek") + 1, col("gameweek") + HORIZON)
    scheduled_count = size(array_intersect(map_keys("schedule"), upcoming_events))
    team_gameweeks = (
        build_team_schedules(opponent_lists)
        .withColumn("gameweek", explode_gameweeks())
        .withColumn("due", scheduled_count)
    )
    resolved_count = sum(isnotnull(column).cast("int") for column in OPPONENT_COLUMNS)
    return with_opponents(team_gameweeks.where("due > 0")).select(
        *TEAM_GAMEWEEK_KEY,
        *OPPONENT_COLUMNS,
        (resolved_count == col("due")).alias("complete"),
    )


def with_match_counts(fixtures: DataFrame, team_gameweeks: DataFrame) -> DataFrame:
    """Add `matches` and `home_matches` counts to each team-gameweek row.

    The counts are zero for a blank gameweek, but null if the gameweek's fixtures are missing.
    """
    fixture_teams = fixtures.selectExpr(
        "season_id",
        "event AS gameweek",
        "matches.team_h AS hosts",
        "matches.team_a AS guests",
    )

    def count_matches(teams_col: str) -> Column:
        return array_size(
            F.filter(teams_col, lambda team: team == col("team_id"))
        ).cast("bigint")

    return team_gameweeks.join(fixture_teams, ["season_id", "gameweek"], "left").select(
        *team_gameweeks.columns,
        (count_matches("hosts") + count_matches("guests")).alias("matches"),
        count_matches("hosts").alias("home_matches"),
    )


def with_calendar(players: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Add `calendar`, the per-gameweek match counts of each player's team, for `matches_in`."""
    team_gameweeks = (
        players.select(*TEAM_KEY)
        .dropna()
        .distinct()
        .withColumn("gameweek", explode_gameweeks())
    )
    calendar = sort_array(collect_list(struct("gameweek", "matches", "home_matches")))
    calendars = (
        with_match_counts(fixtures, team_gameweeks)
        .groupBy(*TEAM_KEY)
        .agg(calendar.alias("calendar"))
    )
    return players.join(calendars, TEAM_KEY, "left")


def matches_in(gameweek: Column) -> Column:
    """Look up the team's match count for `gameweek` in `calendar`, defaulting to 1 if unknown."""
    return coalesce(get("calendar", gameweek - 1)["matches"], lit(1))


def _concat_ordered_names(name_col: str) -> Column:
    """Concatenate a group's names in `seq` order. All names must come from the same response."""
    concatenated = expr(
        f"listagg({name_col}, '{OPPONENT_SEPARATOR}') WITHIN GROUP (ORDER BY seq)"
    )
    return when(count(name_col) == count("*"), concatenated)
