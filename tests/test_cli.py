"""Tests for the CLI, run in-process with the test Spark session."""

from os.path import relpath

import pytest

from tests.comparing import values
from tests.league import numbers, player, roster, squad
from touchline.catalog import QUERIES
from touchline.cli import main


@pytest.fixture
def tables(league):
    league.bootstrap(roster(player(1)))
    for gameweek in (1, 2, 3):
        league.live(gameweek, numbers({1: gameweek}))
    league.picks(7, 2, squad(1))
    return ["--tables", league.save()]


@pytest.fixture
def production(tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f'[development]\nroot = "{tmp_path}/dev"\ndatabase = "cli_dev"\n'
        f'[production]\nroot = "{tmp_path}/live"\ndatabase = "cli_live"\n'
    )
    return ["--settings", str(settings_path), "--environment", "production"]


def test_jobs_write_only_to_selected_environment(spark, tables, production, tmp_path):
    main(["refresh", *tables, *production, "--gameweeks", "1"])
    main(["update", *tables, *production])
    main(["merge-picks", *tables, *production, "--since", "2022-01-01"])
    assert values(spark.table("cli_live.season_summary"), "gameweek") == [(1,), (3,)]
    assert (tmp_path / "live" / "picks").exists() and not (tmp_path / "dev").exists()


def test_publish_writes_season_table_under_relative_root(spark, tmp_path):
    settings_path = tmp_path / "relative.toml"
    root = tmp_path / "deep" / "store"
    settings_path.write_text(
        f'[development]\nroot = "{relpath(root)}"\ndatabase = "cli_relative"\n'
    )
    main(["publish", "--settings", str(settings_path)])
    assert (root / "published" / "season_summary").exists()


def test_unknown_environment_exits_with_usage_error(production, capsys):
    with pytest.raises(SystemExit):
        main(["publish", *production, "--environment", "staging"])
    assert "no environment 'staging'" in capsys.readouterr().err


def test_query_writes_results_to_output_directory(spark, tables, tmp_path):
    main(
        [
            "query",
            "manager_gameweek_scores",
            *tables,
            "--output",
            str(tmp_path / "scores"),
        ]
    )
    assert values(
        spark.read.parquet(str(tmp_path / "scores")), "manager_id", "score"
    ) == [(7, 2)]


def test_list_prints_all_queries(capsys):
    main(["list"])
    assert set(QUERIES) <= set(capsys.readouterr().out.split())
