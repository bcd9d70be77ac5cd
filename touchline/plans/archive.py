"""Publish past seasons from an archive where the season appears only in the directory name.

    <root>/<season>/gw_summary/**/*.parquet      <season> is `7` or `season_id=7`

Other files, such as player snapshots, are ignored. The archive is never modified.
"""

from contextlib import suppress
from urllib.parse import urlsplit

from touchline.operators.unions import union_by_name
from touchline.storage.drift import read_with_schema_drift
from touchline.storage.filesystem import exists, glob_exists, qualify_path
from touchline.storage.tables import create_empty_df
from touchline.storage.warehouse import SUMMARY_SCHEMA, Warehouse

GAMEWEEK_FOLDER = "gw_summary"


def import_archive(root: str, warehouse: Warehouse, season: int | None = None) -> None:
    """Overwrite published data from the archive, for every archived season or only `season`.

    Seasons without gameweek files are left unchanged. If the load fails, no season is updated.
    """
    spark = warehouse.spark
    root = qualify_path(warehouse.spark, root)
    if not exists(spark, root):
        raise FileNotFoundError(f"there is no archive at {root}")
    season_glob = "*" if season is None else f"{{{season:d},season_id={season:d}}}"
    path_glob = f"{root}/{season_glob}/{GAMEWEEK_FOLDER}"
    depth = urlsplit(root, allow_fragments=False).path.count("/")
    path_regexes = {
        "season_id": rf"^\w+:(?://[^/]*)?+(?:/[^/]+){{{depth}}}/(?:season_id=)?(-?\d+)/"
    }

    dfs = [create_empty_df(spark, SUMMARY_SCHEMA)]
    if glob_exists(spark, path_glob):
        with suppress(FileNotFoundError):
            dfs.append(
                read_with_schema_drift(spark, path_glob, SUMMARY_SCHEMA, path_regexes)
            )
    warehouse.published.replace_seasons(union_by_name(dfs))
