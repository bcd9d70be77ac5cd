"""Gameweek arithmetic. Gameweeks are ordinal numbers, unrelated to the calendar."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    explode,
    expr,
    lit,
    max_by,
    sequence,
    when,
)

from touchline.game import GAMEWEEKS, LAST_GAMEWEEK


def gameweek_from_key(key: Column) -> Column:
    """Parse a string key that exactly matches a gameweek; null for "07", " 7" or "39"."""
    return when(
        key.isin([str(gameweek) for gameweek in GAMEWEEKS]), key.try_cast("int")
    )


def ascending_sequence(first: Column | int, last: Column | int) -> Column:
    """Return the inclusive sequence from `first` to `last`, or null if it would be descending."""
    first, last = lit(first), lit(last)
    return when(first <= last, sequence(first, last))


def explode_gameweeks() -> Column:
    """Generate one row for each gameweek of a season."""
    return explode(ascending_sequence(1, LAST_GAMEWEEK))


def gameweek_bit() -> Column:
    """Encode `gameweek` as a single bit, so a set of gameweeks fits in one integer bitmask."""
    return expr("shiftleft(1L, gameweek)")


def count_gameweeks() -> Column:
    """Count a group's distinct gameweeks, avoiding the extra shuffle of a distinct count."""
    return bit_count(bit_or(gameweek_bit())).cast("bigint")


def earliest_peak_gameweek(points: Column) -> Column:
    """Return the gameweek with the most `points` in a group; ties go to the earliest."""
    return max_by("gameweek", points * (LAST_GAMEWEEK + 1) - col("gameweek"))
