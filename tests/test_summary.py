"""Test the gameweek summary against hand-computed results for small leagues."""

from tests.comparing import values
from tests.league import (
    MY_MANAGER_ID,
    matches,
    numbers,
    make_pick,
    player,
    roster,
    squad,
)
from touchline.operators.schedule import OPPONENT_COLUMNS
from touchline.operators.squads import ROLE_COLUMNS
from touchline.plans.intake import REJECTED_RESPONSES
from touchline.plans.snapshot import refresh_players
from touchline.plans.summary import (
    REFUSED_GAMEWEEKS,
    rebuild_manager_summary,
    rebuild_summary,
)


def test_builds_summary_from_raw_json_end_to_end(league, warehouse):
    league.bootstrap(
        roster(
            player(10, team=1, first="Ana", second="Silva"),
            player(11, team=2, first="Bo", second="Öberg"),
            player(12, team=3, first="Cy", second=None),
            player(13, team=9, first="Di", second="Roy"),
            player(14, team=1, first="Ed", second="Fox"),
        )
    )
    influence = {10: "41.2", 11: "0.0", 12: "", 13: "7", 99: "1.5"}
    entries = [
        {"id": pid, "stats": {"influence": value}} for pid, value in influence.items()
    ]
    entries[0]["stats"] |= {"starts": 1, "gameweek": 30}
    league.live(1, {"elements": entries})
    league.live(2, {"elements": []})
    my_picks = [
        make_pick(10, 1, 2, captain=True),
        make_pick(11, 12, 0, vice=True),
        make_pick(14, 2, 1),
    ]
    league.picks(MY_MANAGER_ID, 1, {"picks": my_picks})
    league.picks(MY_MANAGER_ID, 2, squad(12))
    league.picks(MY_MANAGER_ID + 1, 1, squad(12, 13))
    league.fixtures(1, matches((1, 2)))
    league.fixtures(2, matches((3, 1), (1, 2)))
    league.fixtures(3, [])
    league.fixtures(4, matches((2, 3), (3, 2)))
    league.fixtures(6, matches((2, 1)))
    league.fixtures(7, matches((1, 3)))

    rebuild_summary(league.landing(), warehouse)

    summary_df = warehouse.summary.read()
    assert values(
        summary_df, "id", "gameweek", "influence", "full_name", "team_name"
    ) == [
        (10, 1, 41.2, "Ana Silva", "Alder"),
        (11, 1, 0.0, "Bo Öberg", "Birch"),
        (12, 1, None, None, "Cedar"),
        (13, 1, 7.0, "Di Roy", None),
        (99, 1, 1.5, None, None),
    ]
    assert values(
        summary_df.dropna(how="all", subset=ROLE_COLUMNS), "id", *ROLE_COLUMNS
    ) == [
        (10, 1, 2, 1, 0),
        (11, 12, 0, 0, 1),
    ]
    assert values(summary_df, "id", *OPPONENT_COLUMNS) == [
        (10, "Cedar, Birch", None, None, None, "Birch"),
        (11, "Alder", None, "Cedar, Cedar", None, "Alder"),
        (12, "Alder", None, "Birch, Birch", None, None),
        (13, None, None, None, None, None),
        (99, None, None, None, None, None),
    ]
    other_stats = dict(summary_df.select("id", "other_stats").collect())
    assert (other_stats[10], other_stats[11]) == ({"starts": "1", "gameweek": "30"}, {})


def test_duplicate_join_keys_fan_out_and_null_keys_do_not_match(league, warehouse):
    teams = [(1, "Alder"), (2, "Yew"), (2, "Birch")]
    league.bootstrap(roster(player(1), player(1), player(None), teams=teams))
    league.live(37, numbers({1: 5, None: 6}))
    league.fixtures(38, matches((1, 2)))
    league.picks(MY_MANAGER_ID, 37, squad(1, 1, None))

    rebuild_summary(league.landing(), warehouse)

    columns = (
        "id",
        "my_team_position",
        "team_name",
        "team_to_play_1",
        "team_to_play_2",
    )
    assert values(warehouse.summary.read(), *columns) == [
        (None, None, None, None, None),
        *[(1, 1, "Alder", "Yew, Birch", None)] * 2,
        *[(1, 2, "Alder", "Yew, Birch", None)] * 2,
    ]


def test_reports_rejected_gameweeks_and_malformed_responses(league, warehouse, caplog):
    league.bootstrap(roster(player(1)))
    for gameweek in (1, 2, 6, 7):
        league.live(gameweek, numbers({1: 0}))
    league.fixtures(7, matches((1, 9)))
    league.live(1, numbers({1: 0}), season=2)
    malformed_response = league.live(3, {"detail": "busy"})
    league.live(4, {"elements": []})

    rebuild_summary(league.landing(), warehouse)

    assert values(warehouse.summary.read(), "season_id", "gameweek") == [(1, 1), (1, 7)]
    assert values(
        warehouse.read_report(REFUSED_GAMEWEEKS), "season_id", "gameweek", "status"
    ) == [
        (1, 2, "unknown_opponent"),
        (1, 6, "unknown_opponent"),
        (2, 1, "no_bootstrap"),
    ]
    assert values(
        warehouse.read_report(REJECTED_RESPONSES), "feed", "fetch_id", "reason"
    ) == [("live", malformed_response["fetch_id"], "wrong_shape")]
    assert f"{REFUSED_GAMEWEEKS}: 3" in caplog.text


def test_refresh_overwrites_snapshot_and_preserves_other_seasons(league, warehouse):
    for season in (1, 2, 3):
        league.bootstrap(roster(player(1), player(2)), season=season)
    refresh_players(league.landing(), warehouse)

    league.rows["bootstrap_responses"].clear()
    league.bootstrap(roster(player(3)), season=1)
    league.bootstrap({"detail": "busy"}, season=2)
    league.bootstrap(roster(), season=3)
    refresh_players(league.landing(), warehouse)

    assert values(warehouse.player_info.read(), "season_id", "id") == [
        (1, 3),
        (2, 1),
        (2, 2),
    ]


def test_withdrawn_squads_are_deleted_from_manager_summary(league, warehouse):
    league.bootstrap(roster(player(1)))
    for gameweek in (1, 2):
        league.live(gameweek, numbers({1: 4}))
        league.picks(7, gameweek, squad(1, 2))
    rebuild_manager_summary(league.landing(), warehouse)
    assert values(warehouse.manager_summary.read(), "gameweek", "id") == [
        (1, 1),
        (2, 1),
    ]

    league.picks(7, 2, {"detail": "gone"})
    rebuild_manager_summary(league.landing(), warehouse)
    assert values(warehouse.manager_summary.read(), "gameweek", "id") == [(1, 1)]
