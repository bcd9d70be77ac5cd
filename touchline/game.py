"""Game rules and shared join keys."""

LAST_GAMEWEEK = 38
GAMEWEEKS = range(1, LAST_GAMEWEEK + 1)

# Fixture lookahead and player form lookback, both in gameweeks.
HORIZON = 5
FORM_WINDOW = 5

# Minimum minutes in a season for a player to count as a regular.
REGULAR_MINUTES = 450

# Statistics that the API returns as integers.
COUNTS = (
    "minutes",
    "goals_scored",
    "assists",
    "goals_conceded",
    "bonus",
    "total_points",
)

# Statistics that the API returns as decimal strings.
METRICS = (
    "influence",
    "creativity",
    "threat",
    "ict_index",
    "expected_goals",
    "expected_assists",
    "expected_goal_involvements",
    "expected_goals_conceded",
)

STATS = COUNTS + METRICS

KEEPER, DEFENDER, MIDFIELDER, FORWARD = POSITIONS = (1, 2, 3, 4)

# Players per position in a squad, and the minimum and maximum per position in a starting eleven.
SQUAD_QUOTAS = {KEEPER: 2, DEFENDER: 5, MIDFIELDER: 5, FORWARD: 3}
MIN_STARTERS = {KEEPER: 1, DEFENDER: 3, MIDFIELDER: 2, FORWARD: 1}
MAX_STARTERS = {KEEPER: 1, DEFENDER: 5, MIDFIELDER: 5, FORWARD: 3}
SQUAD_SIZE = 15
STARTERS = 11
MAX_PER_TEAM = 3
BUDGET = 1000

# Player, team and match ids are only unique within a season, so every key starts with `season_id`.
GAMEWEEK_KEY = ["season_id", "gameweek"]
PLAYER_KEY = ["season_id", "id"]
TEAM_KEY = ["season_id", "team_id"]
MANAGER_KEY = ["season_id", "manager_id"]
LEAGUE_KEY = ["season_id", "league_id"]
STAT_LINE_KEY = ["season_id", "gameweek", "id"]
SQUAD_KEY = ["season_id", "manager_id", "gameweek"]
TEAM_GAMEWEEK_KEY = ["season_id", "gameweek", "team_id"]
