"""Names, keys, labels and feature lists shared by every job.

The values below define the pipeline's semantics: table names of the landed
archive, natural keys, the playoff stage bins and the model inputs.
"""

from __future__ import annotations

# Landed tables of the statistics archive.
LEAGUES = "leagues"
TEAM_EXTRACTS = "team_season_extracts"
PLAYER_BASE_EXTRACTS = "player_base_extracts"
PLAYER_ADVANCED_EXTRACTS = "player_advanced_extracts"
PLAYER_GAME_LOGS = "player_game_logs"
TEAM_GAME_LOGS = "team_game_logs"
STANDINGS = "standings_extracts"

PLAYOFFS = "Playoffs"
REGULAR_SEASON = "Regular Season"
PER_GAME = "PerGame"
TOTALS = "Totals"

LOADED_AT = "LOADED_AT"

# Natural keys of the landed tables (a row is current when it has the greatest LOADED_AT of its key).
TEAM_EXTRACT_KEY = ("TEAM_ID", "SEASON", "SEASON_TYPE", "PER_MODE")
PLAYER_EXTRACT_KEY = ("PLAYER_ID", "TEAM_ID", "SEASON", "SEASON_TYPE", "PER_MODE")
PLAYER_GAME_KEY = ("GAME_ID", "PLAYER_ID")
TEAM_GAME_KEY = ("GAME_ID", "TEAM_ID")
STANDINGS_KEY = ("TEAM_ID", "SEASON")

# Statistic columns of a team dashboard row, GP through PLUS_MINUS.
TEAM_STAT_COLUMNS = (
    "GP", "W", "L", "W_PCT", "MIN", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT",
    "FTM", "FTA", "FT_PCT", "OREB", "DREB", "REB", "AST", "TOV", "STL", "BLK", "BLKA",
    "PF", "PFD", "PTS", "PLUS_MINUS",
)

# Box-score counting columns of a player game row.
GAME_COUNT_COLUMNS = (
    "MIN", "FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "OREB", "DREB", "REB",
    "AST", "STL", "BLK", "TOV", "PF", "PTS", "PLUS_MINUS",
)

# Playoff stage bins over playoff wins, closed on the right: (low, high] -> label.
STAGE_BINS = (
    (-1, 3, "First Round"),
    (3, 7, "Second Round"),
    (7, 11, "Conference Finals"),
    (11, 15, "Finals"),
    (15, 20, "Champion"),
)
STAGE_LABELS = tuple(label for _, _, label in STAGE_BINS)
# Stages that count as a deep playoff run.
DEEP_STAGES = ("Conference Finals", "Finals", "Champion")
# Stage given to appended regular-season rows, and the season tag suffix they carry.
UNKNOWN_STAGE = "Unknown"
REG_TAG = "-reg"

# Identifiers of a modeling table row.
ID_COLUMNS = ("team_id", "team_name", "season")
# The nine efficiency metrics, in output order.
METRICS = (
    "effective_field_goal_pct",
    "turnover_ratio",
    "offensive_rebound_rate",
    "assist_turnover_ratio",
    "three_point_rate",
    "free_throw_rate",
    "rebound_rate",
    "defensive_rebound_rate",
    "net_rating_proxy",
)
# The six metrics the forest is trained on, in model order.
MODEL_FEATURES = (
    "effective_field_goal_pct",
    "turnover_ratio",
    "offensive_rebound_rate",
    "assist_turnover_ratio",
    "free_throw_rate",
    "net_rating_proxy",
)
LABEL = "deep_playoff_run"
STAGE = "playoff_stage"
REG_PREFIX = "reg_"

# Forest settings: 100 trees, Gini, bootstrap, 2 features per split, depth up to 30, seed 1.
FOREST_TREES = 100
FOREST_MAX_DEPTH = 30
FOREST_FEATURES_PER_SPLIT = 2
FOREST_SEED = 1
FOREST_MAX_BINS = 256
