"""Test data builders for landing tables. All names, numbers and malformed bodies are synthetic."""

import json
import os
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from touchline.sources.feeds import BOOTSTRAP, FIXTURES, LIVE, PICKS, Feed
from touchline.sources.landing import TABLE_SCHEMAS, Landing

MY_MANAGER_ID = 1
SEASON_START = datetime(2022, 8, 1, tzinfo=UTC)


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the directory of the shared sample tables for a scale factor such as "sf0.001"."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def season_timestamp(days: float) -> datetime:
    """Return the timestamp the given number of days after the season start."""
    return SEASON_START + timedelta(days=days)


def player(player_id, team=1, position=3, cost=50, first="Ana", second="Silva") -> dict:
    """Build a player entry for a bootstrap response."""
    names = {"first_name": first, "second_name": second}
    return {
        "id": player_id,
        **names,
        "team": team,
        "element_type": position,
        "now_cost": cost,
    }


def roster(*players: dict, teams=((1, "Alder"), (2, "Birch"), (3, "Cedar"))) -> dict:
    """Build a bootstrap response body."""
    return {
        "teams": [{"id": team, "name": name} for team, name in teams],
        "elements": players,
    }


def numbers(points: dict, **extra_stats) -> dict:
    """Build a live response body from a mapping of player id to points."""
    entries = (
        (key, {"total_points": value, **extra_stats}) for key, value in points.items()
    )
    return {
        "elements": [{"id": player_id, "stats": stats} for player_id, stats in entries]
    }


def matches(*fixtures: tuple) -> list[dict]:
    """Build a fixtures response body from tuples of home team, away team and optional scores."""
    fields = ("team_h", "team_a", "team_h_score", "team_a_score")
    return [dict(zip(fields, fixture, strict=False)) for fixture in fixtures]


def make_pick(player_id, position=1, multiplier=1, captain=False, vice=False) -> dict:
    """Build an entry for a picks response."""
    flags = {"is_captain": captain, "is_vice_captain": vice}
    return {
        "element": player_id,
        "position": position,
        "multiplier": multiplier,
        **flags,
    }


def squad(*ids) -> dict:
    """Build a picks response body with every player starting and no captain."""
    return {
        "picks": [
            make_pick(player_id, slot) for slot, player_id in enumerate(ids, start=1)
        ]
    }


def write_table(rows: list[dict], table_name: str, path: Path) -> None:
    """Write rows to a Parquet file using the schema of the given landing table."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


class LeagueBuilder:
    """Builder for landing table rows. By default, responses added later count as newer.

    String and None bodies are stored unchanged; any other body is serialised as JSON.
    """

    def __init__(self, spark: SparkSession, folder: Path):
        self.spark = spark
        self.rows = {name: [] for name in TABLE_SCHEMAS}
        self._folders = (folder / str(index) for index in count())
        self._fetch_ids = count(1)
        self.season(1)

    def season(self, season, my_manager=MY_MANAGER_ID) -> None:
        self.rows["seasons"].append({"season_id": season, "my_manager_id": my_manager})

    def member(self, league_id, manager_id, season=1) -> None:
        row = {"league_id": league_id, "season_id": season, "manager_id": manager_id}
        self.rows["mini_league_members"].append(row)

    def backfill(self, gameweek_key, season=1) -> None:
        row = {
            "request_id": 1,
            "season_id": season,
            "gameweek_key": gameweek_key,
            "requested_at": season_timestamp(0),
        }
        self.rows["backfill_requests"].append(row)

    def bootstrap(self, body, **metadata) -> dict:
        return self._respond(BOOTSTRAP, {}, body, **metadata)

    def live(self, gameweek, body, **metadata) -> dict:
        return self._respond(LIVE, {"gameweek": gameweek}, body, **metadata)

    def fixtures(self, event, body, **metadata) -> dict:
        return self._respond(FIXTURES, {"event": event}, body, **metadata)

    def picks(self, manager_id, gameweek, body, **metadata) -> dict:
        return self._respond(
            PICKS, {"manager_id": manager_id, "gameweek": gameweek}, body, **metadata
        )

    def save(self) -> str:
        """Write a snapshot of the tables to a new directory and return its path."""
        output_dir = next(self._folders)
        for name, rows in self.rows.items():
            write_table(rows, name, output_dir / f"{name}.parquet")
        return str(output_dir)

    def landing(self) -> Landing:
        """Save a snapshot of the tables and return it as a `Landing` for use as job input."""
        return Landing.of(self.spark, self.save())

    def _respond(
        self, feed: Feed, params: dict, body, season=1, at=0.0, landed=None
    ) -> dict:
        row = {
            "fetch_id": next(self._fetch_ids),
            "season_id": season,
            **params,
            "fetched_at": season_timestamp(at),
            "landed_at": season_timestamp(at if landed is None else landed),
            "body": body if body is None or isinstance(body, str) else json.dumps(body),
        }
        self.rows[feed.table].append(row)
        return row
