"""Generate a small random league with a high rate of edge cases and invalid data.

All data, including the deliberately malformed response bodies, is synthetic.
"""

import json
from collections.abc import Callable
from functools import partial
from random import Random

from tests.league import MY_MANAGER_ID, LeagueBuilder, make_pick, player, roster, squad
from touchline.game import COUNTS, METRICS

GAMEWEEKS = (1, 2, 3, 4, 6, 7, 12, 19, 20, 24, 25, 26, 27, 34, 37, 38)
PLAYERS = range(1, 25)
TEAMS = range(1, 6)
MANAGERS = range(1, 14)

_MALFORMED_BODIES = (
    None,
    "",
    " ",
    "<html>",
    "null",
    '"busy"',
    "7",
    "[]",
    '{"detail": "busy"}',
)
_OTHER_STATS = (
    "starts",
    "Starts",
    "Minutes",
    "season_id",
    "id",
    "gameweek",
    "km run",
    "a.b",
    "é",
)


def populate_messy_data(league: LeagueBuilder, seed: int) -> LeagueBuilder:
    """Add five seasons; one has no bootstrap, one has no manager, and one is unlisted."""
    generator = _MessyDataGenerator(league, Random(seed))
    for season, my_manager_id in (
        (2, MY_MANAGER_ID),
        (-3, None),
        (500, 2),
        (9, MY_MANAGER_ID),
    ):
        league.season(season, my_manager_id)
    for season in (1, 2, -3, 500, 77):
        generator.add_season(season, has_bootstrap=season != 2)
    return league


class _MessyDataGenerator:
    def __init__(self, league: LeagueBuilder, rng: Random):
        self.league = league
        self.random = rng

    def add_season(self, season: int, has_bootstrap: bool) -> None:
        league, rng = self.league, self.random
        for _ in range(5 * has_bootstrap):
            self.fetch(league.bootstrap, self.roster, season)
        for event in range(1, 44):
            self.fetch(partial(league.fixtures, event), self.matches, season)
        for gameweek in GAMEWEEKS:
            self.fetch(partial(league.live, gameweek), self.numbers, season)
        for manager_id in MANAGERS:
            player_ids = [1, 2, 3, *rng.sample(PLAYERS[3:18], 4)]
            for gameweek in GAMEWEEKS[rng.randrange(4) : rng.randrange(8, 20)]:
                player_ids[rng.randrange(len(player_ids))] = rng.choice(
                    [*player_ids, *PLAYERS]
                )
                add_response = partial(league.picks, manager_id, gameweek)
                self.fetch(add_response, partial(self.squad, player_ids), season)
        for same_squad_manager_id in (98, 99):
            league.picks(same_squad_manager_id, 1, squad(1, 2, 3), season=season)
        for manager_id in rng.choices([*MANAGERS, None, 97, 98], k=25):
            league.member(rng.randrange(4), manager_id, season)
        for gameweek in rng.choices([*GAMEWEEKS, 5], k=12):
            key = self.mostly(str(gameweek), None, "39", "07", " 7", "gw7", "7\n")
            league.backfill(key, season)

    def mostly(self, default, *alternatives, chance=0.1):
        return (
            self.random.choice(alternatives)
            if self.random.random() < chance
            else default
        )

    def fetch(self, add_response: Callable, make_body: Callable, season: int) -> None:
        for _ in range(self.random.choice((0, 1, 1, 1, 1, 2, 2, 3))):
            text = json.dumps(
                make_body(), indent=self.mostly(None, 1), sort_keys=self.mostly(0, 1)
            )
            body = self.mostly(
                text, *_MALFORMED_BODIES, text[:-2], text + "x", text * 2, chance=0.15
            )
            fetched_at = self.random.randrange(0, 300, 60) + self.random.choice(
                (0, 0, 0.001, 0.999)
            )
            landed_at = fetched_at + self.random.choice((0, 1 / 24, 0.05, 90))
            row = add_response(body, season=season, at=fetched_at, landed=landed_at)
            table_rows = next(
                rows for rows in self.league.rows.values() if rows and rows[-1] is row
            )
            table_rows.extend([row] * self.mostly(0, 1, 2))

    def roster(self) -> dict:
        player_ids = [
            self.mostly(base_id, None, base_id + 1, chance=0.08) for base_id in PLAYERS
        ]
        players = [
            player(
                player_id,
                team=self.mostly(TEAMS[i % len(TEAMS)], None, 9, 1),
                position=self.mostly((1, 2, 2, 3, 3, 4)[i % 6], None, 5, 4),
                cost=self.mostly(self.random.randrange(30, 90, 10), None),
                first=self.mostly("Ana", None, "", " Ana", "Åsa"),
                second=f"Silva {player_id}",
            )
            for i, player_id in enumerate(player_ids)
        ]
        teams = [(team, self.mostly(f"Team {team}", "Elm, Ash", "")) for team in TEAMS]
        duplicate_team = (
            self.random.choice([*TEAMS, None]),
            self.mostly("Twin", None, chance=0.2),
        )
        return roster(*players, teams=[*teams, duplicate_team])

    def matches(self) -> list[dict]:
        def random_team() -> int | None:
            return self.mostly(self.random.choice(TEAMS), None, 9, chance=0.012)

        def random_score() -> int | None:
            return self.mostly(self.random.randrange(4), None)

        match_ids = self.random.choices(
            [*range(60), *[None] * 6], k=self.random.randrange(4)
        )
        return [
            dict(
                id=match_id,
                team_h=random_team(),
                team_a=random_team(),
                team_h_score=random_score(),
                team_a_score=random_score(),
            )
            for match_id in match_ids
        ]

    def numbers(self) -> dict:
        player_ids = [
            self.mostly(base_id, None, base_id + 1, 99) for base_id in PLAYERS
        ]
        entries = [
            {"id": player_id, "stats": self.mostly(self.stats(), None, {})}
            for player_id in player_ids
        ]
        invalid_entry = {
            "id": 1,
            "stats": {"threat": self.random.choice(("n/a", "1,5", "NaN", "1;2", "-"))},
        }
        return {
            "elements": self.mostly(
                entries, [], {}, [{}], [*entries, invalid_entry], chance=0.15
            )
        }

    def stats(self) -> dict:
        stats = {
            name: self.mostly(self.random.randrange(-1, 4), None) for name in COUNTS
        }
        stats["minutes"] = self.mostly(90, 0, 30, None, chance=0.3)
        for metric in self.random.sample(METRICS, 7):
            stats[metric] = self.mostly(
                f"{self.random.uniform(-1, 9):.2f}", None, "", "7", "7.0"
            )
        extra_value = self.random.choice((3, 'say "hi"', "", True, None))
        return self.mostly(
            stats, {**stats, self.random.choice(_OTHER_STATS): extra_value}
        )

    def squad(self, player_ids: list[int]) -> dict:
        picks = [
            make_pick(
                self.mostly(player_id, None, 99, chance=0.04),
                position=self.mostly(slot, None, chance=0.03),
                multiplier=self.mostly(2 if slot == 1 else 1, 0, 3, None),
                captain=self.mostly(slot == 1, True, False, chance=0.05),
                vice=slot == 2,
            )
            for slot, player_id in enumerate(player_ids, start=1)
        ]
        incomplete_pick = {
            key: value for key, value in make_pick(1).items() if key != "multiplier"
        }
        invalid_picks = [
            *picks,
            self.random.choice((None, incomplete_pick, make_pick(1, captain=None))),
        ]
        return {
            "picks": self.mostly(
                picks, invalid_picks, invalid_picks, [make_pick(None)], [], None, "none"
            )
        }
