"""Registry of queries by name. Each query takes a SparkSession and the landed tables."""

from collections.abc import Callable
from inspect import getmembers, isfunction, signature
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from touchline.advice import budget, planning, replacements
from touchline.history import careers, corrections
from touchline.models import forecasts, recommendations, styles
from touchline.plans import (
    backfill,
    compaction,
    intake,
    open_stats,
    publish,
    quarantine,
    refresh,
    snapshot,
    summary,
)
from touchline.quality import reconciliation, validation, worklists
from touchline.reports.leagues import chances, communities, standings
from touchline.reports.managers import copycats, scores, substitutions, transfers
from touchline.reports.ownership import combinations, shares
from touchline.reports.players import gameweeks, seasons
from touchline.reports.teams import schedules, strength
from touchline.sources.landing import Source
from touchline.views import fixtures, players, squads, stats, stored

Query = Callable[[SparkSession, Source], DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the functions defined in `modules` whose first parameters are `(spark, source)`."""
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__
        and list(signature(function).parameters)[:2] == ["spark", "source"]
    }


QUERIES_BY_TOPIC = {
    "Jobs, run in a trial warehouse": _discover_queries(
        snapshot,
        summary,
        publish,
        refresh,
        backfill,
        intake,
        open_stats,
        quarantine,
        compaction,
    ),
    "Data quality": _discover_queries(validation, reconciliation, worklists),
    "History": _discover_queries(corrections, careers),
    "Players": _discover_queries(seasons, gameweeks),
    "Teams": _discover_queries(schedules, strength),
    "Managers": _discover_queries(scores, substitutions, transfers, copycats),
    "Mini-leagues": _discover_queries(standings, chances, communities),
    "Ownership": _discover_queries(shares, combinations),
    "Advice": _discover_queries(replacements, budget, planning),
    "Models": _discover_queries(forecasts, styles, recommendations),
    "Steps of the gameweek summary": _discover_queries(
        players, stats, squads, fixtures, stored
    ),
}

QUERIES = {
    name: query for topic in QUERIES_BY_TOPIC.values() for name, query in topic.items()
}
