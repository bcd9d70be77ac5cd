"""Run the jobs, streams and queries over a directory of landed tables."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from touchline.catalog import QUERIES, QUERIES_BY_TOPIC
from touchline.environments import DEVELOPMENT, load_environment
from touchline.game import GAMEWEEKS
from touchline.plans.archive import import_archive
from touchline.plans.backfill import run_backfill
from touchline.plans.compaction import compact
from touchline.plans.incremental import catch_up
from touchline.plans.latest import update_latest
from touchline.plans.open_stats import store_open_lines
from touchline.plans.picks_store import merge_picks
from touchline.plans.publish import publish, publish_drifted
from touchline.plans.quarantine import quarantine_responses
from touchline.plans.refresh import STAGES, refresh_seasons
from touchline.plans.summary import rebuild_manager_summary
from touchline.quality.worklists import build_cutoffs_at, stale_since
from touchline.session import build_session
from touchline.sources.files import landing_from_files
from touchline.sources.landing import Landing
from touchline.storage.warehouse import Warehouse
from touchline.streaming.gameweeks import follow_stat_lines, start_summary_stream
from touchline.streaming.health import follow_health
from touchline.streaming.inbox import StreamSource
from touchline.streaming.ownership import follow_ownership
from touchline.streaming.scores import follow_scores

# Jobs whose only arguments are the landed tables and a warehouse.
SIMPLE_JOBS = {
    "update": update_latest,
    "catch-up": catch_up,
    "manager-summary": rebuild_manager_summary,
    "quarantine": quarantine_responses,
    "open-stats": store_open_lines,
}

STREAMS = {
    "stat-lines": follow_stat_lines,
    "summary": lambda source, warehouse: start_summary_stream(
        source, source.folder, warehouse
    ),
    "ownership": follow_ownership,
    "scores": follow_scores,
    "health": follow_health,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the command line by default) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if "environment" in options:
        try:
            options.environment = load_environment(
                options.settings, options.environment
            )
        except (OSError, TypeError, ValueError) as error:
            parser.error(f"unusable settings: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    options.run(options)


def _refresh(options: Namespace) -> None:
    """Rebuild the player snapshot, the gameweek summary and the season table, in that order."""
    refresh_seasons(
        _build_landing(options),
        options.environment,
        seasons=options.seasons,
        gameweeks=options.gameweeks,
        run_id=options.run_id,
        stop_after=options.stop_after,
    )


def _backfill(options: Namespace) -> None:
    """Recompute the gameweeks listed in the backfill_requests table."""
    landing = _build_landing(options)
    run_backfill(landing, _build_warehouse(options), landing.table("backfill_requests"))


def _publish(options: Namespace) -> None:
    """Reload the season table from the stored gameweeks."""
    if options.from_files:
        publish_drifted(options.from_files, _build_warehouse(options))
    else:
        publish(_build_warehouse(options))


def _import_archive(options: Namespace) -> None:
    """Publish past seasons from an archive with one directory per season."""
    import_archive(options.archive, _build_warehouse(options), options.season)


def _merge_picks(options: Namespace) -> None:
    """Merge newly landed picks responses into the stored picks table."""
    merge_picks(
        _build_landing(options).where(col("landed_at") >= options.since),
        _build_warehouse(options),
    )


def _run_simple_job(options: Namespace) -> None:
    SIMPLE_JOBS[options.command](_build_landing(options), _build_warehouse(options))


def _compact(options: Namespace) -> None:
    """Copy only the current responses to a new directory."""
    _write_or_show(compact(_build_landing(options), options.target), options)


def _stale(options: Namespace) -> None:
    """List the gameweeks whose inputs changed since an earlier run."""
    landing = _build_landing(options)
    _write_or_show(
        stale_since(landing, build_cutoffs_at(landing, options.since)), options
    )


def _follow(options: Namespace) -> None:
    """Run a streaming query that updates a stored table as responses land."""
    source = StreamSource(
        build_session(), options.tables, options.poll_every, options.files_per_batch
    )
    STREAMS[options.stream](source, _build_warehouse(options)).awaitTermination()


def _query(options: Namespace) -> None:
    """Run one of the queries that `list` shows."""
    _write_or_show(
        QUERIES[options.name](build_session(), _build_landing(options)), options
    )


def _list(_: Namespace) -> None:
    """List the available queries with their descriptions."""
    for topic, queries in QUERIES_BY_TOPIC.items():
        print(topic)
        for name, query in queries.items():
            print(f"  {name:26}{_get_docstring_summary(query)}")


def _build_landing(options: Namespace) -> Landing:
    landing = Landing.of(build_session(), options.tables)
    return landing_from_files(landing, options.files) if options.files else landing


def _build_warehouse(options: Namespace) -> Warehouse:
    return options.environment.warehouse(build_session())


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    table_args, file_args, env_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    table_args.add_argument(
        "--tables", required=True, help="folder of the landed Parquet tables"
    )
    file_args.add_argument(
        "--files", help="read the responses from this folder of raw files instead"
    )
    env_args.add_argument(
        "--settings", default="touchline.toml", help="file of the environments"
    )
    env_args.add_argument("--environment", default=DEVELOPMENT)
    output_args.add_argument(
        "--output", help="write Parquet to this new folder instead of a preview"
    )

    parser = ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = _get_docstring_summary(SIMPLE_JOBS.get(name, handler))
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command("refresh", _refresh, table_args, file_args, env_args)
    refresh.add_argument(
        "--seasons", type=int, nargs="+", help="default: all listed seasons"
    )
    refresh.add_argument(
        "--gameweeks",
        type=int,
        nargs="+",
        choices=GAMEWEEKS,
        default=GAMEWEEKS,
        metavar="1..38",
    )
    refresh.add_argument("--run-id", help="repeat an earlier id to resume that run")
    refresh.add_argument("--stop-after", choices=STAGES)
    for name in SIMPLE_JOBS:
        add_command(name, _run_simple_job, table_args, file_args, env_args)
    add_command("backfill", _backfill, table_args, file_args, env_args)
    add_command("publish", _publish, env_args).add_argument(
        "--from-files",
        help="load this folder of gameweek files, whatever their schemas",
    )
    archive = add_command("import-archive", _import_archive, env_args)
    archive.add_argument("archive", help="the folder that holds the seasons' folders")
    archive.add_argument("--season", type=int, help="default: all archived seasons")
    add_command(
        "merge-picks", _merge_picks, table_args, file_args, env_args
    ).add_argument(
        "--since",
        type=instant,
        required=True,
        help="merge what landed from this time on",
    )
    add_command("compact", _compact, table_args, file_args, output_args).add_argument(
        "target"
    )
    add_command("stale", _stale, table_args, file_args, output_args).add_argument(
        "--since", type=instant, required=True, help="the time of the last run"
    )
    follow = add_command("follow", _follow, table_args, env_args)
    follow.add_argument("stream", choices=STREAMS)
    follow.add_argument(
        "--poll-every", help='such as "1 minute"; default: catch up and stop'
    )
    follow.add_argument("--files-per-batch", type=int)
    add_command("query", _query, table_args, file_args, output_args).add_argument(
        "name", choices=QUERIES, metavar="name"
    )
    add_command("list", _list)
    return parser
