"""Deployment environments, such as development and production, that must never share storage."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations
from pathlib import Path

from pyspark.sql import SparkSession

from touchline.storage.tables import SEASONS_PER_FOLDER
from touchline.storage.warehouse import Warehouse

DEVELOPMENT = "development"


@dataclass(frozen=True)
class Environment:
    """Storage configuration for one environment's files and SQL tables."""

    root: str
    database: str
    seasons_per_folder: int = SEASONS_PER_FOLDER

    def warehouse(self, spark: SparkSession) -> Warehouse:
        """Return the warehouse for this environment."""
        return Warehouse(
            spark, self.root.rstrip("/"), self.database, self.seasons_per_folder
        )


def load_environment(settings_file: str | Path, name: str = DEVELOPMENT) -> Environment:
    """Load the named environment from a TOML file with one table per environment."""
    settings = tomllib.loads(Path(settings_file).read_text(encoding="utf-8"))
    environments = {
        env_name: Environment(**config) for env_name, config in settings.items()
    }
    _validate_isolation(environments)
    if name not in environments:
        raise ValueError(
            f"{settings_file} has no environment {name!r}, only {sorted(settings)}"
        )
    return environments[name]


def _validate_isolation(environments: Mapping[str, Environment]) -> None:
    for (name, env), (other_name, other_env) in permutations(environments.items(), 2):
        is_nested = f"{env.root}/".startswith(f"{other_env.root.rstrip('/')}/")
        if is_nested or env.database.lower() == other_env.database.lower():
            raise ValueError(
                f"{name} and {other_name} must not share a root or a database"
            )
