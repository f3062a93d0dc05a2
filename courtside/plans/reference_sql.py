"""Reference SQL (DuckDB dialect) stating what each query returns, over views named like the tables.

Each constant is named for what it computes. The tests run it in DuckDB against the same
Parquet tables and compare the rows with those of the Spark query. Division guards use
NULLIF (DuckDB divides by zero to infinity), double rounding is half-even on the binary
value, and DuckDB decimals are cast to DOUBLE so arithmetic matches Spark's.
"""

from courtside import schema as S

# Landed columns of the team dashboards, in their order.
TEAM_EXTRACT_COLUMNS = (
    "TEAM_ID", "TEAM_NAME", *S.TEAM_STAT_COLUMNS, "GP_RANK", "W_RANK", "W_PCT_RANK", "PTS_RANK",
    "PLUS_MINUS_RANK", "LEAGUE_ID", "SEASON", "SEASON_TYPE", "PER_MODE", "LOADED_AT",
)
# Landed columns of the player dashboards, in their order.
PLAYER_BASE_COLUMNS = (
    "PLAYER_ID", "PLAYER_NAME", "NICKNAME", "TEAM_ID", "TEAM_ABBREVIATION", "AGE", "GP", "W", "L",
    "W_PCT", "MIN", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA", "FT_PCT", "OREB",
    "DREB", "REB", "AST", "TOV", "STL", "BLK", "BLKA", "PF", "PFD", "PTS", "PLUS_MINUS", "DD2", "TD3",
    "GP_RANK", "MIN_RANK", "FG_PCT_RANK", "PLUS_MINUS_RANK", "LEAGUE_ID", "SEASON", "SEASON_TYPE",
    "PER_MODE", "LOADED_AT",
)
PLAYER_ADVANCED_COLUMNS = (
    "PLAYER_ID", "PLAYER_NAME", "TEAM_ID", "TEAM_ABBREVIATION", "AGE", "GP", "W", "L", "W_PCT", "MIN",
    "OFF_RATING", "DEF_RATING", "NET_RATING", "AST_PCT", "AST_TO", "AST_RATIO", "OREB_PCT", "DREB_PCT",
    "REB_PCT", "TM_TOV_PCT", "EFG_PCT", "TS_PCT", "USG_PCT", "PACE", "PIE", "POSS", "NET_RATING_RANK",
    "USG_PCT_RANK", "LEAGUE_ID", "SEASON", "SEASON_TYPE", "PER_MODE", "LOADED_AT",
)


def _lower(cols, drop_rank: bool = False) -> str:
    kept = [c for c in cols if not (drop_rank and c.lower().endswith("_rank"))]
    return ", ".join(f"{c} AS {c.lower()}" for c in kept)


def _current(table: str, keys) -> str:
    return f"SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY LOADED_AT DESC) = 1"


def _in(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


CURRENT_TEAM_EXTRACTS = _current("team_season_extracts", S.TEAM_EXTRACT_KEY)
CURRENT_PLAYER_GAME_LOGS = _current("player_game_logs", S.PLAYER_GAME_KEY)
CURRENT_TEAM_GAME_LOGS = _current("team_game_logs", S.TEAM_GAME_KEY)
_CURRENT_PLAYER_BASE = _current("player_base_extracts", S.PLAYER_EXTRACT_KEY)
_CURRENT_PLAYER_ADVANCED = _current("player_advanced_extracts", S.PLAYER_EXTRACT_KEY)


def _team_rows(season_type: str, per_mode: str = "PerGame") -> str:
    return f"(SELECT * FROM ({CURRENT_TEAM_EXTRACTS}) WHERE SEASON_TYPE = '{season_type}' AND PER_MODE = '{per_mode}')"


INGEST_TEAM_STATS_DEFAULTS = f"SELECT * FROM {_team_rows('Playoffs')}"
INGEST_PLAYER_STATS_DEFAULTS = (
    f"SELECT * FROM ({_CURRENT_PLAYER_BASE}) "
    "WHERE SEASON_TYPE = 'Playoffs' AND PER_MODE = 'PerGame'"
)
INGEST_GAME_LOGS_DEFAULTS = (
    f"SELECT * FROM ({CURRENT_PLAYER_GAME_LOGS}) WHERE SEASON_TYPE = 'Playoffs'"
)

NORMALIZED_TEAM_EXTRACTS = f"SELECT {_lower(TEAM_EXTRACT_COLUMNS)} FROM team_season_extracts"
TEAM_EXTRACTS_WITHOUT_RANKS = f"SELECT {_lower(TEAM_EXTRACT_COLUMNS, True)} FROM team_season_extracts"

_STAGE = (
    "CASE WHEN w > -1 AND w <= 3 THEN 'First Round' WHEN w > 3 AND w <= 7 THEN 'Second Round' "
    "WHEN w > 7 AND w <= 11 THEN 'Conference Finals' WHEN w > 11 AND w <= 15 THEN 'Finals' "
    "WHEN w > 15 AND w <= 20 THEN 'Champion' END"
)
_METRICS = {
    "effective_field_goal_pct": "(fgm + 0.5::DOUBLE * fg3m) / NULLIF(fga, 0)",
    "turnover_ratio": "(tov * 100) / NULLIF(fga + fta * 0.44::DOUBLE + ast + tov, 0)",
    "offensive_rebound_rate": "oreb / NULLIF(reb, 0)",
    "assist_turnover_ratio": "ast / NULLIF(tov, 0)",
    "three_point_rate": "fg3a / NULLIF(fga, 0)",
    "free_throw_rate": "fta / NULLIF(fga, 0)",
    "rebound_rate": "reb / NULLIF(min, 0)",
    "defensive_rebound_rate": "dreb / NULLIF(reb, 0)",
    "net_rating_proxy": "plus_minus::DOUBLE",
}
_METRIC_SELECT = ", ".join(f"{expr} AS {name}" for name, expr in _METRICS.items())
_DEEP = "CASE WHEN playoff_stage IN ('Conference Finals', 'Finals', 'Champion') THEN 1 ELSE 0 END"

PLAYOFF_STAGE_OF_CURRENT_TEAMS = f"SELECT TEAM_ID, SEASON, W, {_STAGE} AS playoff_stage FROM {_team_rows('Playoffs')}"
EFFICIENCY_FEATURES = (
    f"SELECT {_lower(TEAM_EXTRACT_COLUMNS, True)}, {_METRIC_SELECT} FROM {_team_rows('Playoffs')}"
)
PLAYOFF_MODELING_TABLE = (
    f"SELECT TEAM_ID AS team_id, TEAM_NAME AS team_name, SEASON AS season, {_STAGE} AS playoff_stage, "
    f"{_METRIC_SELECT} FROM {_team_rows('Playoffs')}"
)
REGULAR_MODELING_TABLE = (
    f"SELECT TEAM_ID AS team_id, TEAM_NAME AS team_name, SEASON AS season, {_METRIC_SELECT} "
    f"FROM {_team_rows('Regular Season')}"
)


def _changed_since(cutoff: str) -> str:
    """Modeling rows that landings after ``cutoff`` added or changed."""
    parts = []
    for season_type, table, stage in (("Playoffs", PLAYOFF_MODELING_TABLE, "playoff_stage"), ("Regular Season", REGULAR_MODELING_TABLE, "NULL")):
        earlier = table.replace("FROM team_season_extracts", f"FROM (FROM team_season_extracts WHERE LOADED_AT <= '{cutoff}')")
        old, new = (stage if stage == "NULL" else f"{x}.{stage}" for x in "ba")
        parts.append(
            f"SELECT '{season_type}' AS season_type, a.team_id, a.season, CASE WHEN b.team_id IS NULL THEN 'added' ELSE 'changed' END AS change, "
            f"{old} AS old_stage, {new} AS new_stage FROM ({table}) a LEFT JOIN ({earlier}) b ON a.team_id = b.team_id AND a.season = b.season "
            "WHERE b.team_id IS NULL OR a IS DISTINCT FROM b"
        )
    return " UNION ALL ".join(parts)


MODELING_ROWS_CHANGED_SINCE_MID_MAY = _changed_since("2025-05-15 00:00:00")
NUMERIC_MODELING_COLUMNS = f"SELECT team_id, {', '.join(S.METRICS)} FROM ({PLAYOFF_MODELING_TABLE})"
REG_PREFIXED_MODELING_TABLE = (
    f"SELECT team_id, team_name, season, {', '.join(f'{m} AS reg_{m}' for m in S.METRICS)} FROM ({REGULAR_MODELING_TABLE})"
)
LATEST_REGULAR_SEASON_ROWS = (
    f"SELECT * FROM ({REGULAR_MODELING_TABLE}) WHERE season = (SELECT max(season) FROM ({REGULAR_MODELING_TABLE}))"
)
TAGGED_LATEST_REGULAR_ROWS = (
    f"SELECT * REPLACE (season || '-reg' AS season), 'Unknown' AS playoff_stage FROM "
    f"(SELECT {_lower(TEAM_EXTRACT_COLUMNS, True)} FROM {_team_rows('Regular Season')}) "
    f"WHERE season = (SELECT max(SEASON) FROM {_team_rows('Regular Season')})"
)
AUGMENTED_TRAINING_ROWS = (
    f"SELECT * FROM ({PLAYOFF_MODELING_TABLE}) UNION ALL "
    f"SELECT team_id, team_name, season || '-reg' AS season, 'Unknown' AS playoff_stage, {', '.join(S.METRICS)} "
    f"FROM ({LATEST_REGULAR_SEASON_ROWS})"
)
_COMPLETE = " AND ".join(
    [f"{c} IS NOT NULL" for c in (*S.ID_COLUMNS, S.STAGE)] + [f"isfinite({m})" for m in S.METRICS]
)
COMPLETE_TRAINING_ROWS = f"SELECT * FROM ({AUGMENTED_TRAINING_ROWS}) WHERE {_COMPLETE}"
LABELLED_TRAINING_ROWS = f"SELECT *, {_DEEP} AS deep_playoff_run FROM ({COMPLETE_TRAINING_ROWS})"
DEEP_RUN_LABELS = f"SELECT team_id, season, playoff_stage, deep_playoff_run FROM ({LABELLED_TRAINING_ROWS})"
LATEST_REAL_SEASON = f"SELECT max(season) AS season FROM ({COMPLETE_TRAINING_ROWS}) WHERE season NOT LIKE '%-reg%'"
STAGE_COUNTS = (
    f"SELECT season, playoff_stage, count(*) AS teams, sum({_DEEP}) AS deep_runs "
    f"FROM ({PLAYOFF_MODELING_TABLE}) GROUP BY ALL"
)
CLASS_BALANCE_BY_SEASON = (
    f"SELECT season, count(*) AS rows, sum(deep_playoff_run) AS positives, "
    f"sum(deep_playoff_run) / count(*) AS positive_rate FROM ({LABELLED_TRAINING_ROWS}) GROUP BY season"
)
_FEATURES6 = ", ".join(S.MODEL_FEATURES)
HOLDOUT_SPLIT = (
    f"SELECT team_id, season, CASE WHEN season = ({LATEST_REAL_SEASON}) THEN 'test' ELSE 'train' END AS split, "
    f"{_FEATURES6}, deep_playoff_run FROM ({LABELLED_TRAINING_ROWS})"
)
_TEST_ROWS = f"SELECT l.* FROM ({LABELLED_TRAINING_ROWS}) l WHERE season = ({LATEST_REAL_SEASON})"
_TRAIN_ROWS = f"SELECT l.* FROM ({LABELLED_TRAINING_ROWS}) l WHERE season IS DISTINCT FROM ({LATEST_REAL_SEASON})"
BALANCED_CLASS_WEIGHTS = (
    f"SELECT deep_playoff_run, rows, (sum(rows) OVER ())::DOUBLE / ((count(*) OVER ()) * rows) AS weight "
    f"FROM (SELECT deep_playoff_run, count(*) AS rows FROM ({_TRAIN_ROWS}) GROUP BY 1)"
)
ACTUAL_DEEP_RUNS = f"SELECT team_id, team_name, season FROM ({_TEST_ROWS}) WHERE deep_playoff_run = 1"
RANKED_TEST_ROWS_BY_NET_RATING = (
    "SELECT team_id, team_name, net_rating_proxy AS score, deep_playoff_run AS actual, "
    "(row_number() OVER (ORDER BY net_rating_proxy DESC, team_name, team_id))::INT AS position "
    f"FROM ({_TEST_ROWS})"
)
TOP_FOUR_BY_NET_RATING = f"SELECT * FROM ({RANKED_TEST_ROWS_BY_NET_RATING}) WHERE position <= 4"
PRECISION_AT_FOUR_BY_NET_RATING = (
    "SELECT 4 AS k, coalesce(sum(CASE WHEN position <= 4 AND actual = 1 THEN 1 ELSE 0 END), 0) AS hits, "
    "CASE WHEN count(*) > 0 THEN coalesce(sum(CASE WHEN position <= 4 AND actual = 1 THEN 1 ELSE 0 END), 0) "
    f"/ least(4, count(*)) END AS precision FROM ({RANKED_TEST_ROWS_BY_NET_RATING})"
)


def _pairwise_auc(rows: str, label: str, score: str, group: str) -> str:
    """Exact AUC by its definition: every (positive, negative) pair in a group, ties one half."""
    return (
        f"WITH r AS (SELECT {group} AS g, {label} AS y, {score} AS s FROM ({rows}) WHERE {score} IS NOT NULL), "
        "c AS (SELECT g, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS positives, "
        "sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS negatives FROM r GROUP BY g), "
        "p AS (SELECT a.g, sum(CASE WHEN a.s > b.s THEN 1.0 WHEN a.s = b.s THEN 0.5 ELSE 0.0 END)::DOUBLE AS right_pairs "
        "FROM r a JOIN r b ON a.g = b.g AND a.y = 1 AND b.y <> 1 GROUP BY a.g) "
        "SELECT c.g AS season, positives, negatives, CASE WHEN positives > 0 AND negatives > 0 "
        "THEN p.right_pairs / (positives::DOUBLE * negatives::DOUBLE) END AS auc FROM c LEFT JOIN p ON c.g = p.g"
    )


TEST_SEASON_AUC_OF_NET_RATING = _pairwise_auc(_TEST_ROWS, "deep_playoff_run", "net_rating_proxy", "season")
AUC_OF_NET_RATING_BY_SEASON = _pairwise_auc(
    f"SELECT * FROM ({LABELLED_TRAINING_ROWS}) WHERE season NOT LIKE '%-reg%'", "deep_playoff_run", "net_rating_proxy", "season"
)


def _correlations(columns, by: str | None) -> str:
    group = f"{by}, " if by else ""
    parts = []
    for a in columns:
        for b in columns:
            parts.append(
                f"SELECT {group}'{a}' AS feature_a, '{b}' AS feature_b, "
                f"corr(CASE WHEN isfinite({b}::DOUBLE) THEN {b}::DOUBLE END, CASE WHEN isfinite({a}::DOUBLE) THEN {a}::DOUBLE END) AS c "
                f"FROM t {'GROUP BY ' + by if by else ''}"
            )
    body = " UNION ALL ".join(parts)
    return (
        f"WITH t AS ({PLAYOFF_MODELING_TABLE}) SELECT {group}feature_a, feature_b, "
        "CASE WHEN c IS NULL OR isnan(c) THEN NULL ELSE round_even(c * 100.0::DOUBLE, 0) / 100.0::DOUBLE + 0.0 END AS corr "
        f"FROM ({body})"
    )


ROUNDED_CORRELATIONS = _correlations(["team_id", *S.METRICS], None)
ROUNDED_CORRELATIONS_BY_SEASON = _correlations(list(S.METRICS), "season")
REGULAR_METRICS_WITH_PLAYOFF_OUTCOME = (
    f"SELECT r.*, p.playoff_stage, CASE WHEN p.playoff_stage IN ('Conference Finals', 'Finals', 'Champion') "
    f"THEN 1 ELSE 0 END AS deep_playoff_run FROM ({REG_PREFIXED_MODELING_TABLE}) r "
    f"LEFT JOIN ({PLAYOFF_MODELING_TABLE}) p ON r.team_id = p.team_id AND r.season = p.season"
)

# ---------------------------------------------------------------- team game logs

_PAIRED = (
    f"WITH g AS ({CURRENT_TEAM_GAME_LOGS}), "
    "n AS (SELECT GAME_ID, count(*) AS k, count(DISTINCT TEAM_ID) AS d FROM g GROUP BY GAME_ID), "
    "pair AS (SELECT a.*, b.TEAM_ID AS opp_team, b.PTS AS opp_pts, b.FGM AS opp_fgm, b.FGA AS opp_fga, "
    "b.FG3M AS opp_fg3m, b.FG3A AS opp_fg3a, b.FTA AS opp_fta, b.OREB AS opp_oreb, b.TOV AS opp_tov, b.WL AS opp_wl "
    "FROM g a JOIN n ON a.GAME_ID = n.GAME_ID AND n.k = 2 AND n.d = 2 "
    "JOIN g b ON a.GAME_ID = b.GAME_ID AND a.TEAM_ID <> b.TEAM_ID) "
)
SERIES_FROM_GAME_LOGS = (
    _PAIRED
    + "SELECT LEAGUE_ID, SEASON, TEAM_ID AS team_a, opp_team AS team_b, count(*) AS games, "
    "sum(CASE WHEN WL = 'W' THEN 1 ELSE 0 END) AS wins_a, sum(CASE WHEN opp_wl = 'W' THEN 1 ELSE 0 END) AS wins_b, "
    "NULL::BIGINT AS winner, min(GAME_DATE) AS first_date, max(GAME_DATE) AS last_date "
    "FROM pair WHERE TEAM_ID < opp_team GROUP BY ALL"
)
SERIES_RESULTS = (
    "SELECT * REPLACE (CASE WHEN wins_a >= 4 AND wins_a > wins_b THEN team_a "
    f"WHEN wins_b >= 4 AND wins_b > wins_a THEN team_b END AS winner) FROM ({SERIES_FROM_GAME_LOGS})"
)
OPPONENT_STATS = (
    _PAIRED
    + "SELECT TEAM_ID, SEASON, count(*) AS games, avg(PTS) AS pts_for, avg(opp_pts) AS pts_against, "
    "sum(opp_fgm)::DOUBLE / NULLIF(sum(opp_fga), 0) AS opp_fg_pct, "
    "sum(opp_fg3m)::DOUBLE / NULLIF(sum(opp_fg3a), 0) AS opp_fg3_pct FROM pair GROUP BY ALL"
)
TEAM_RATINGS_FROM_LOGS = (
    _PAIRED
    + "SELECT TEAM_ID, SEASON, count(*) AS games, "
    "CASE WHEN count(OREB) = count(*) THEN 100.0::DOUBLE * sum(PTS) / NULLIF(sum(FGA + 0.44::DOUBLE * FTA - OREB + TOV), 0) END AS off_rating, "
    "CASE WHEN count(opp_oreb) = count(*) THEN 100.0::DOUBLE * sum(opp_pts) / NULLIF(sum(opp_fga + 0.44::DOUBLE * opp_fta - opp_oreb + opp_tov), 0) END AS def_rating "
    "FROM pair GROUP BY ALL"
)
TEAM_RATINGS = f"SELECT *, off_rating - def_rating AS net_rating FROM ({TEAM_RATINGS_FROM_LOGS})"
HOME_AWAY_SPLITS = (
    "SELECT TEAM_ID, SEASON, venue, count(*) AS games, sum(CASE WHEN WL = 'W' THEN 1 ELSE 0 END) AS wins, "
    "avg(PLUS_MINUS) AS avg_margin FROM (SELECT *, CASE WHEN MATCHUP LIKE '% vs. %' THEN 'home' "
    f"WHEN MATCHUP LIKE '% @ %' THEN 'away' END AS venue FROM ({CURRENT_TEAM_GAME_LOGS})) "
    "WHERE venue IS NOT NULL GROUP BY ALL"
)
ROLLING_FORM = (
    "SELECT TEAM_ID, SEASON, GAME_ID, GAME_DATE, "
    "(row_number() OVER (PARTITION BY TEAM_ID, SEASON ORDER BY GAME_DATE, GAME_ID))::INT AS game_number, "
    "avg(PLUS_MINUS) OVER (PARTITION BY TEAM_ID, SEASON ORDER BY GAME_DATE, GAME_ID "
    f"ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_margin FROM ({CURRENT_TEAM_GAME_LOGS})"
)
WIN_STREAKS = (
    "WITH o AS (SELECT TEAM_ID, SEASON, WL, row_number() OVER (PARTITION BY TEAM_ID, SEASON ORDER BY GAME_DATE, GAME_ID) "
    "- row_number() OVER (PARTITION BY TEAM_ID, SEASON, WL ORDER BY GAME_DATE, GAME_ID) AS island "
    f"FROM ({CURRENT_TEAM_GAME_LOGS})), runs AS (SELECT TEAM_ID, SEASON, WL, island, count(*) AS len FROM o GROUP BY ALL) "
    "SELECT TEAM_ID, SEASON, sum(len) AS games, "
    "coalesce(max(CASE WHEN WL = 'W' THEN len END), 0)::INT AS longest_win_streak, "
    "coalesce(max(CASE WHEN WL = 'L' THEN len END), 0)::INT AS longest_loss_streak FROM runs GROUP BY ALL"
)
GAME_INTEGRITY = (
    f"WITH t AS ({CURRENT_TEAM_GAME_LOGS}), pp AS (SELECT GAME_ID, TEAM_ID, sum(PTS) AS ppts "
    f"FROM ({CURRENT_PLAYER_GAME_LOGS}) GROUP BY ALL), "
    "r AS (SELECT t.*, pp.ppts, sum(t.PTS) OVER (PARTITION BY t.GAME_ID) AS game_pts FROM t "
    "LEFT JOIN pp ON t.GAME_ID = pp.GAME_ID AND t.TEAM_ID = pp.TEAM_ID), "
    "a AS (SELECT GAME_ID, count(*) AS team_rows, count(DISTINCT TEAM_ID) AS teams, "
    "sum(CASE WHEN WL = 'W' THEN 1 ELSE 0 END) AS w, sum(CASE WHEN WL = 'L' THEN 1 ELSE 0 END) AS l, "
    "max(CASE WHEN WL = 'W' THEN PTS END) AS w_pts, max(CASE WHEN WL = 'L' THEN PTS END) AS l_pts, "
    "bool_and(coalesce(PLUS_MINUS = 2 * PTS - game_pts, false)) AS margin_ok, "
    "bool_and(coalesce(ppts, 0) = PTS) AS players_ok FROM r GROUP BY GAME_ID) "
    "SELECT GAME_ID, team_rows, CASE WHEN team_rows <> 2 OR teams <> 2 THEN 'team_rows' "
    "WHEN w <> 1 OR l <> 1 THEN 'result' WHEN NOT (w_pts > l_pts) THEN 'score' "
    "WHEN NOT margin_ok THEN 'margin' WHEN NOT players_ok THEN 'players' ELSE 'ok' END AS status FROM a"
)

FORECAST_FEATURES = (
    f"WITH reg AS (SELECT *, 100 * (PTS - PLUS_MINUS) / NULLIF(FGA + 0.44::DOUBLE * FTA - OREB + TOV, 0) AS rating FROM {_team_rows('Regular Season')}), "
    f"po AS (SELECT TEAM_ID, SEASON, GP, W, {_STAGE} AS playoff_stage FROM {_team_rows('Playoffs')}), "
    "prior AS (SELECT r.TEAM_ID, r.SEASON, count(p.SEASON) AS prior_seasons, coalesce(sum(p.GP), 0)::BIGINT AS prior_games, "
    f"coalesce(sum(p.W), 0)::BIGINT AS prior_wins, coalesce(sum({_DEEP}), 0)::BIGINT AS prior_deep_runs "
    "FROM reg r LEFT JOIN po p ON p.TEAM_ID = r.TEAM_ID AND p.SEASON < r.SEASON GROUP BY ALL), "
    "landed AS (SELECT DISTINCT TEAM_ID, SEASON, LOADED_AT, GP, W FROM team_season_extracts WHERE SEASON_TYPE = 'Regular Season' AND PER_MODE = 'Totals'), "
    "form AS (SELECT TEAM_ID, SEASON, GP - lag(GP) OVER o AS games, W - lag(W) OVER o AS wins FROM landed "
    "WINDOW o AS (PARTITION BY TEAM_ID, SEASON ORDER BY LOADED_AT) QUALIFY row_number() OVER (PARTITION BY TEAM_ID, SEASON ORDER BY LOADED_AT DESC) = 1) "
    "SELECT b.*, reg.rating AS reg_defensive_rating, prior_seasons, prior_games, prior_wins, prior_deep_runs, "
    "CASE WHEN games > 0 THEN games END AS late_games, CASE WHEN games > 0 THEN wins / games END AS late_win_pct "
    f"FROM ({REGULAR_METRICS_WITH_PLAYOFF_OUTCOME}) b JOIN reg ON reg.TEAM_ID = b.team_id AND reg.SEASON = b.season "
    "JOIN prior ON prior.TEAM_ID = b.team_id AND prior.SEASON = b.season LEFT JOIN form ON form.TEAM_ID = b.team_id AND form.SEASON = b.season"
)

# ---------------------------------------------------------------- players

_BOX = f"SELECT {_lower(PLAYER_BASE_COLUMNS, True)} FROM ({_CURRENT_PLAYER_BASE}) WHERE SEASON_TYPE = 'Playoffs' AND PER_MODE = 'PerGame'"
_ADV = f"SELECT {_lower(PLAYER_ADVANCED_COLUMNS, True)} FROM ({_CURRENT_PLAYER_ADVANCED}) WHERE SEASON_TYPE = 'Playoffs' AND PER_MODE = 'PerGame'"
_BOX_COLS = [c.lower() for c in PLAYER_BASE_COLUMNS if not c.lower().endswith("_rank")]
_ADV_ONLY = [c.lower() for c in PLAYER_ADVANCED_COLUMNS if not c.lower().endswith("_rank") and c.lower() not in _BOX_COLS]
_NULL_SAFE_KEYS = " AND ".join(f"b.{k} IS NOT DISTINCT FROM a.{k}" for k in ("player_id", "team_id", "season"))
MERGED_PLAYER_STATS = (
    f"SELECT {', '.join('b.' + c for c in _BOX_COLS)}, {', '.join('a.' + c for c in _ADV_ONLY)} "
    f"FROM ({_BOX}) b JOIN ({_ADV}) a ON {_NULL_SAFE_KEYS}"
)
UNMATCHED_BASE_ROWS = (
    f"SELECT b.player_id, b.team_id, b.season, b.league_id, b.gp, b.min FROM ({_BOX}) b "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({_ADV}) a WHERE {_NULL_SAFE_KEYS})"
)
PLAYER_USAGE_SHARES = (
    "SELECT *, minutes::DOUBLE / NULLIF(sum(minutes) OVER (PARTITION BY TEAM_ID, SEASON), 0) AS minutes_share, "
    "fga::DOUBLE / NULLIF(sum(fga) OVER (PARTITION BY TEAM_ID, SEASON), 0) AS fga_share FROM "
    "(SELECT PLAYER_ID, TEAM_ID, SEASON, count(*) AS games, sum(MIN) AS minutes, sum(FGA) AS fga "
    f"FROM ({CURRENT_PLAYER_GAME_LOGS}) GROUP BY ALL)"
)
PLAYOFF_SCORING_LEADERS = (
    "SELECT LEAGUE_ID, SEASON, position, PLAYER_ID, games, points FROM (SELECT *, "
    "(row_number() OVER (PARTITION BY LEAGUE_ID, SEASON ORDER BY points DESC, PLAYER_ID))::INT AS position FROM "
    f"(SELECT LEAGUE_ID, SEASON, PLAYER_ID, count(*) AS games, sum(PTS) AS points FROM ({CURRENT_PLAYER_GAME_LOGS}) "
    "GROUP BY ALL)) WHERE position <= 5"
)
PLAYER_EXTRACT_RECONCILIATION = (
    f"WITH e AS (SELECT PLAYER_ID, TEAM_ID, SEASON, GP, PTS, REB, AST FROM ({_CURRENT_PLAYER_BASE}) WHERE PER_MODE = 'Totals'), "
    "l AS (SELECT PLAYER_ID, TEAM_ID, SEASON, count(*) AS log_gp, sum(PTS) AS log_pts, sum(REB) AS log_reb, "
    f"sum(AST) AS log_ast FROM ({CURRENT_PLAYER_GAME_LOGS}) GROUP BY ALL) "
    "SELECT CASE WHEN e.SEASON IS NOT NULL THEN e.PLAYER_ID ELSE l.PLAYER_ID END AS PLAYER_ID, "
    "CASE WHEN e.SEASON IS NOT NULL THEN e.TEAM_ID ELSE l.TEAM_ID END AS TEAM_ID, "
    "coalesce(e.SEASON, l.SEASON) AS SEASON, e.GP AS ext_gp, l.log_gp, e.PTS AS ext_pts, l.log_pts, "
    "e.REB AS ext_reb, l.log_reb, e.AST AS ext_ast, l.log_ast, "
    "CASE WHEN e.SEASON IS NULL THEN 'missing_extract' WHEN l.SEASON IS NULL THEN 'missing_logs' "
    "WHEN e.GP = l.log_gp AND e.PTS = l.log_pts AND e.REB = l.log_reb AND e.AST = l.log_ast THEN 'match' "
    "ELSE 'mismatch' END AS status FROM e FULL OUTER JOIN l ON e.PLAYER_ID IS NOT DISTINCT FROM l.PLAYER_ID "
    "AND e.TEAM_ID IS NOT DISTINCT FROM l.TEAM_ID AND e.SEASON IS NOT DISTINCT FROM l.SEASON"
)
_CHANGED = ", ".join(
    f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in S.GAME_COUNT_COLUMNS
)
RESTATEMENT_LOG = (
    "WITH k AS (SELECT GAME_ID, PLAYER_ID, count(DISTINCT LOADED_AT)::INT AS versions, min(LOADED_AT) AS first_loaded, "
    f"max(LOADED_AT) AS last_loaded FROM player_game_logs GROUP BY ALL HAVING count(DISTINCT LOADED_AT) >= 2), "
    "v AS (SELECT DISTINCT ON (GAME_ID, PLAYER_ID, LOADED_AT) * FROM player_game_logs) "
    "SELECT k.GAME_ID, k.PLAYER_ID, versions, first_loaded, last_loaded, "
    f"list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed FROM k "
    "JOIN v f ON f.GAME_ID = k.GAME_ID AND f.PLAYER_ID = k.PLAYER_ID AND f.LOADED_AT = k.first_loaded "
    "JOIN v l ON l.GAME_ID = k.GAME_ID AND l.PLAYER_ID = k.PLAYER_ID AND l.LOADED_AT = k.last_loaded"
)
LATE_ARRIVAL_REPORT = (
    "SELECT LEAGUE_ID, SEASON, count(*) AS rows, sum(CASE WHEN d > 1 THEN 1 ELSE 0 END) AS late_rows, "
    "max(d)::INT AS max_delay_days FROM (SELECT *, date_diff('day', TRY_CAST(GAME_DATE AS DATE), CAST(LOADED_AT AS DATE)) AS d "
    "FROM player_game_logs) GROUP BY ALL"
)
_NORMAL = "lower(trim(regexp_replace(nfc_normalize(PLAYER_NAME), '\\s+', ' ', 'g')))"
PLAYER_NAME_VARIANTS = (
    "WITH n AS (SELECT DISTINCT PLAYER_ID, PLAYER_NAME FROM (SELECT PLAYER_ID, PLAYER_NAME FROM player_base_extracts "
    "UNION ALL SELECT PLAYER_ID, PLAYER_NAME FROM player_advanced_extracts UNION ALL SELECT PLAYER_ID, PLAYER_NAME "
    "FROM player_game_logs) WHERE PLAYER_NAME IS NOT NULL) "
    f"SELECT PLAYER_ID, list_sort(list(PLAYER_NAME)) AS raw_names, list_sort(list(DISTINCT {_NORMAL})) AS normal_names, "
    f"CASE WHEN count(DISTINCT {_NORMAL}) = 1 THEN 'cosmetic' ELSE 'conflict' END AS status "
    "FROM n GROUP BY PLAYER_ID HAVING count(*) >= 2"
)

# ---------------------------------------------------------------- validation, history, dashboards


def _gt(a: str, b: str) -> str:
    return f"coalesce({a} > {b}, false)"


EXTRACT_VALIDATION = (
    "SELECT TEAM_ID, SEASON, SEASON_TYPE, PER_MODE, LOADED_AT, CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END "
    "AS status, reason FROM (SELECT *, CASE "
    "WHEN TEAM_ID IS NULL OR SEASON IS NULL OR SEASON_TYPE IS NULL OR PER_MODE IS NULL THEN 'null_key' "
    "WHEN NOT coalesce(regexp_full_match(SEASON, '[0-9]{4}-[0-9]{2}') AND "
    "TRY_CAST(substr(SEASON, 6, 2) AS INT) = (TRY_CAST(substr(SEASON, 1, 4) AS INT) + 1) % 100, false) THEN 'bad_season' "
    "WHEN NOT coalesce(SEASON_TYPE IN ('Playoffs', 'Regular Season') AND PER_MODE IN ('PerGame', 'Totals'), false) THEN 'bad_type' "
    "WHEN GP IS NULL OR W IS NULL OR L IS NULL OR GP < 0 OR W < 0 OR L < 0 OR W + L <> GP THEN 'bad_record' "
    f"WHEN {_gt('FGM', 'FGA')} OR {_gt('FG3M', 'FG3A')} OR {_gt('FTM', 'FTA')} OR {_gt('FG3M', 'FGM')} THEN 'bad_counts' "
    "END AS reason FROM team_season_extracts)"
)
_NEGATIVE = " OR ".join(
    f"coalesce({c} < 0, false)"
    for c in ("FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF", "PTS", "MIN")
)
GAME_LOG_VALIDATION = (
    "SELECT GAME_ID, PLAYER_ID, LOADED_AT, CASE WHEN reason IS NULL THEN 'ok' ELSE 'quarantined' END AS status, reason "
    "FROM (SELECT *, CASE WHEN GAME_ID IS NULL OR PLAYER_ID IS NULL OR TEAM_ID IS NULL THEN 'null_key' "
    "WHEN NOT coalesce(regexp_full_match(GAME_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_strptime(GAME_DATE, '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date' "
    f"WHEN {_NEGATIVE} THEN 'negative' "
    f"WHEN {_gt('FGM', 'FGA')} OR {_gt('FG3M', 'FG3A')} OR {_gt('FTM', 'FTA')} OR {_gt('FG3M', 'FGM')} THEN 'made_over_attempts' "
    "WHEN coalesce(PTS <> 2 * FGM + FG3M + FTM, false) THEN 'points' "
    "WHEN OREB IS NOT NULL AND DREB IS NOT NULL AND coalesce(REB <> OREB + DREB, false) THEN 'rebounds' "
    "WHEN NOT coalesce(WL IN ('W', 'L'), false) THEN 'result' END AS reason FROM player_game_logs)"
)
_STATS_ROW = ", ".join(S.TEAM_STAT_COLUMNS)
EXTRACT_HISTORY = (
    f"WITH l AS (SELECT DISTINCT ON (TEAM_ID, SEASON, SEASON_TYPE, PER_MODE, LOADED_AT) TEAM_ID, SEASON, SEASON_TYPE, "
    f"PER_MODE, LOADED_AT, {_STATS_ROW} FROM team_season_extracts), "
    f"c AS (SELECT *, lag(ROW({_STATS_ROW})) OVER (PARTITION BY TEAM_ID, SEASON, SEASON_TYPE, PER_MODE ORDER BY LOADED_AT) AS prev, "
    f"ROW({_STATS_ROW}) AS cur FROM l), o AS (SELECT * FROM c WHERE prev IS NULL OR prev IS DISTINCT FROM cur) "
    "SELECT TEAM_ID, SEASON, SEASON_TYPE, PER_MODE, "
    "(row_number() OVER (PARTITION BY TEAM_ID, SEASON, SEASON_TYPE, PER_MODE ORDER BY LOADED_AT))::INT AS version, "
    "LOADED_AT AS valid_from, lead(LOADED_AT) OVER (PARTITION BY TEAM_ID, SEASON, SEASON_TYPE, PER_MODE ORDER BY LOADED_AT) "
    "AS valid_to, valid_to IS NULL AS is_current, GP, W, L, PTS FROM o"
)
UPSERTED_TEAM_EXTRACTS = f"SELECT {_lower(TEAM_EXTRACT_COLUMNS, True)} FROM ({CURRENT_TEAM_EXTRACTS})"
TEAM_REBRANDS = (
    "SELECT TEAM_ID, SEASON, old_name, new_name FROM (SELECT TEAM_ID, SEASON, lag(TEAM_NAME) OVER "
    "(PARTITION BY TEAM_ID ORDER BY SEASON) AS old_name, TEAM_NAME AS new_name FROM "
    f"{_team_rows('Regular Season')}) WHERE old_name IS NOT NULL AND old_name <> new_name"
)
LEAGUE_SEASON_SUMMARY = (
    "SELECT s.LEAGUE_ID, s.SEASON, l.LEAGUE_NAME, s.teams, s.playoff_teams, s.avg_pts, s.three_point_rate FROM ("
    "SELECT LEAGUE_ID, SEASON, sum(CASE WHEN SEASON_TYPE = 'Regular Season' THEN 1 ELSE 0 END) AS teams, "
    "sum(CASE WHEN SEASON_TYPE = 'Playoffs' THEN 1 ELSE 0 END) AS playoff_teams, "
    "avg(CASE WHEN SEASON_TYPE = 'Regular Season' AND GP > 0 THEN PTS END) AS avg_pts, "
    "avg(CASE WHEN SEASON_TYPE = 'Regular Season' AND GP > 0 AND FGA > 0 AND FG3A IS NOT NULL THEN FG3A / FGA END) "
    f"AS three_point_rate FROM ({CURRENT_TEAM_EXTRACTS}) WHERE PER_MODE = 'PerGame' GROUP BY ALL) s "
    "LEFT JOIN leagues l ON s.LEAGUE_ID = l.LEAGUE_ID WHERE s.teams > 0"
)
_TOL = "0.05::DOUBLE + 1e-9"
PER_MODE_CONSISTENCY = (
    "WITH p AS (SELECT TEAM_ID, SEASON, SEASON_TYPE, "
    "sum(CASE WHEN PER_MODE = 'PerGame' THEN 1 ELSE 0 END) AS n_pg, sum(CASE WHEN PER_MODE = 'Totals' THEN 1 ELSE 0 END) AS n_t, "
    + ", ".join(
        f"max(CASE WHEN PER_MODE = '{m}' THEN {c} END) AS {m}_{c}"
        for m in ("PerGame", "Totals")
        for c in ("GP", "W", "PTS", "FGA", "REB")
    )
    + f" FROM ({CURRENT_TEAM_EXTRACTS}) GROUP BY ALL) "
    "SELECT TEAM_ID, SEASON, SEASON_TYPE, PerGame_GP AS gp_per_game, Totals_GP AS gp_totals, "
    "CASE WHEN n_pg = 0 OR n_t = 0 THEN 'unpaired' WHEN coalesce(PerGame_GP = Totals_GP AND PerGame_W = Totals_W AND ("
    + " AND ".join(f"coalesce(abs(PerGame_{c} - Totals_{c} / NULLIF(Totals_GP, 0)) <= {_TOL}, false)" for c in ("PTS", "FGA", "REB"))
    + " OR coalesce(Totals_GP = 0 AND "
    + " AND ".join(f"PerGame_{c} = 0 AND Totals_{c} = 0" for c in ("PTS", "FGA", "REB"))
    + ", false)), false) THEN 'ok' ELSE 'mismatch' END AS status FROM p"
)
DASHBOARD_RECONCILIATION = (
    f"WITH d AS (SELECT TEAM_ID, SEASON, GP, W, PTS FROM {_team_rows('Playoffs')}), "
    "l AS (SELECT TEAM_ID, SEASON, count(*) AS log_gp, sum(CASE WHEN WL = 'W' THEN 1 ELSE 0 END) AS log_w, "
    f"avg(PTS) AS log_pts FROM ({CURRENT_TEAM_GAME_LOGS}) GROUP BY ALL) "
    "SELECT coalesce(d.TEAM_ID, l.TEAM_ID) AS TEAM_ID, coalesce(d.SEASON, l.SEASON) AS SEASON, d.GP AS dash_gp, l.log_gp, "
    "d.W AS dash_w, l.log_w, d.PTS AS dash_pts, l.log_pts, CASE WHEN d.TEAM_ID IS NULL THEN 'missing_dashboard' "
    "WHEN l.TEAM_ID IS NULL THEN 'missing_logs' WHEN d.GP = l.log_gp AND d.W = l.log_w "
    f"AND abs(d.PTS - l.log_pts) <= {_TOL} THEN 'match' ELSE 'mismatch' END AS status "
    "FROM d FULL OUTER JOIN l ON d.TEAM_ID = l.TEAM_ID AND d.SEASON = l.SEASON"
)
STAGE_CONSISTENCY = (
    f"WITH s AS ({SERIES_RESULTS}), won AS (SELECT winner AS team_id, SEASON AS season, count(*) AS series_won "
    "FROM s WHERE winner IS NOT NULL GROUP BY ALL), "
    f"d AS (SELECT TEAM_ID, SEASON, W, LEAGUE_ID FROM {_team_rows('Playoffs')}) "
    f"SELECT d.TEAM_ID AS team_id, d.SEASON AS season, d.W AS w, {_STAGE.replace('w ', 'd.W ')} AS playoff_stage, "
    "coalesce(won.series_won, 0) AS series_won, round(log2(lg.PLAYOFF_TEAMS))::INT AS bracket_rounds, "
    f"({_STAGE.replace('w ', 'd.W ')}) IS NOT DISTINCT FROM (CASE coalesce(won.series_won, 0) + 1 WHEN 1 THEN 'First Round' "
    "WHEN 2 THEN 'Second Round' WHEN 3 THEN 'Conference Finals' WHEN 4 THEN 'Finals' WHEN 5 THEN 'Champion' END) "
    "AS consistent FROM d LEFT JOIN won ON won.team_id = d.TEAM_ID AND won.season = d.SEASON "
    "LEFT JOIN leagues lg ON lg.LEAGUE_ID = d.LEAGUE_ID"
)
NORMALIZED_CURRENT_PLAYOFF_DASHBOARDS = f"SELECT {_lower(TEAM_EXTRACT_COLUMNS)} FROM {_team_rows('Playoffs')}"

# ---------------------------------------------------------------- jobs and streams



def _with_known_teams(table: str) -> str:
    """Per-game rows of an extract with missing team ids recovered, newest row of each key."""
    known = (
        "SELECT PLAYER_ID, SEASON, TEAM_ABBREVIATION, min(TEAM_ID) AS known FROM player_game_logs "
        "GROUP BY ALL HAVING count(DISTINCT TEAM_ID) = 1"
    )
    return (
        f"SELECT * REPLACE (coalesce(TEAM_ID, known) AS TEAM_ID), TEAM_ID IS NULL AND known IS NOT NULL AS recovered FROM {table} "
        f"LEFT JOIN ({known}) USING (PLAYER_ID, SEASON, TEAM_ABBREVIATION) WHERE PER_MODE = 'PerGame' "
        "QUALIFY row_number() OVER (PARTITION BY PLAYER_ID, coalesce(TEAM_ID, known), SEASON ORDER BY LOADED_AT DESC, TEAM_ID IS NULL AND known IS NOT NULL) = 1"
    )


COMPLETE_PLAYER_STATS = (
    f"WITH b AS (SELECT *, true AS here FROM ({_with_known_teams('player_base_extracts')})), a AS (SELECT *, true AS here FROM ({_with_known_teams('player_advanced_extracts')})) "
    "SELECT coalesce(b.PLAYER_ID, a.PLAYER_ID) AS player_id, coalesce(b.TEAM_ID, a.TEAM_ID) AS team_id, coalesce(b.SEASON, a.SEASON) AS season, "
    "CASE WHEN b.here THEN b.PLAYER_NAME ELSE a.PLAYER_NAME END AS player_name, coalesce(b.here, false) AS has_base, coalesce(a.here, false) AS has_advanced, "
    "coalesce(b.recovered, false) OR coalesce(a.recovered, false) AS team_recovered, b.GP AS gp, b.MIN AS min, b.PTS AS pts, "
    "a.OFF_RATING AS off_rating, a.DEF_RATING AS def_rating, a.USG_PCT AS usg_pct FROM b FULL JOIN a ON b.PLAYER_ID IS NOT DISTINCT FROM a.PLAYER_ID "
    "AND b.TEAM_ID IS NOT DISTINCT FROM a.TEAM_ID AND b.SEASON IS NOT DISTINCT FROM a.SEASON"
)
TEAMMATE_PAIRS = (
    f"WITH p AS ({CURRENT_PLAYER_GAME_LOGS}), g AS (SELECT SEASON, TEAM_ID, count(DISTINCT GAME_ID) AS games, "
    "count(DISTINCT CASE WHEN WL = 'W' THEN GAME_ID END) AS wins FROM p GROUP BY ALL), "
    "t AS (SELECT a.SEASON, a.TEAM_ID, a.PLAYER_ID AS player_a, b.PLAYER_ID AS player_b, count(*) AS games_together, "
    "count(CASE WHEN a.WL = 'W' THEN 1 END) AS wins_together FROM p a JOIN p b ON a.SEASON = b.SEASON AND a.TEAM_ID = b.TEAM_ID "
    "AND a.GAME_ID = b.GAME_ID AND a.PLAYER_ID < b.PLAYER_ID GROUP BY ALL) "
    "SELECT t.*, games - games_together AS games_apart, wins - wins_together AS wins_apart FROM t JOIN g USING (SEASON, TEAM_ID)"
)
COLLECTED_ROWS_PER_SEASON = (
    f"SELECT 'player_per_game_playoffs' AS dataset, SEASON AS season, count(*) AS rows FROM ({INGEST_PLAYER_STATS_DEFAULTS}) GROUP BY ALL "
    "UNION ALL SELECT 'player_advanced_playoffs', SEASON, count(*) FROM "
    f"({_CURRENT_PLAYER_ADVANCED}) WHERE SEASON_TYPE = 'Playoffs' AND PER_MODE = 'PerGame' GROUP BY ALL "
    f"UNION ALL SELECT 'playoff_team_stats', SEASON, count(*) FROM {_team_rows('Playoffs')} GROUP BY ALL "
    f"UNION ALL SELECT 'regular_team_stats', SEASON, count(*) FROM {_team_rows('Regular Season')} GROUP BY ALL "
    f"UNION ALL SELECT 'game_logs', SEASON, count(*) FROM ({INGEST_GAME_LOGS_DEFAULTS}) GROUP BY ALL"
)
PROCESSED_DATASET_SIZES = (
    f"SELECT dataset, sum(rows) AS rows, CASE dataset WHEN 'player_per_game_playoffs' THEN 39 "
    "WHEN 'player_advanced_playoffs' THEN 31 WHEN 'playoff_team_stats' THEN 33 WHEN 'regular_team_stats' THEN 33 "
    f"WHEN 'game_logs' THEN 34 END AS n_columns FROM ({COLLECTED_ROWS_PER_SEASON}) GROUP BY dataset "
    f"UNION ALL SELECT 'player_stats', count(*), 55 FROM ({MERGED_PLAYER_STATS})"
)
STREAMED_TEAM_RECORDS = (
    "SELECT TEAM_ID, SEASON, count(*) AS games, sum(CASE WHEN WL = 'W' THEN 1 ELSE 0 END) AS wins, "
    f"sum(CASE WHEN WL = 'L' THEN 1 ELSE 0 END) AS losses FROM ({CURRENT_TEAM_GAME_LOGS}) GROUP BY ALL"
)
STREAMED_LEAGUE_DAILY_POINTS = (
    "SELECT LEAGUE_ID, GAME_DATE, count(DISTINCT GAME_ID) AS games, count(*) AS player_rows, sum(PTS) AS points "
    f"FROM ({CURRENT_PLAYER_GAME_LOGS}) GROUP BY ALL"
)


def _weighted(value: str) -> str:
    return f"sum({value} * gp * min) / NULLIF(sum(CASE WHEN {value} IS NOT NULL THEN gp * min END), 0)"


TEAM_PLAYER_PROFILE = (
    "SELECT p.*, o.playoff_stage, CASE WHEN o.playoff_stage IN ('Conference Finals', 'Finals', 'Champion') THEN 1 "
    "ELSE 0 END AS deep_playoff_run FROM (SELECT team_id, season, count(*) AS players, sum(gp * min) AS player_minutes, "
    f"{_weighted('usg_pct')} AS weighted_usg_pct, {_weighted('ts_pct')} AS weighted_ts_pct, "
    f"{_weighted('net_rating')} AS weighted_net_rating, max(pie) AS top_pie FROM ({MERGED_PLAYER_STATS}) "
    f"WHERE team_id IS NOT NULL GROUP BY ALL) p LEFT JOIN ({PLAYOFF_MODELING_TABLE}) o "
    "ON p.team_id = o.team_id AND p.season = o.season"
)

PLAYER_PLAYOFF_IMPACT = (
    "SELECT *, points::DOUBLE / NULLIF(sum(points) OVER (PARTITION BY TEAM_ID, SEASON), 0) AS points_share FROM "
    "(SELECT PLAYER_ID, TEAM_ID, SEASON, count(*) AS games, sum(PTS) AS points, avg(PTS) AS points_per_game, "
    f"avg(PLUS_MINUS) AS plus_minus_per_game FROM ({CURRENT_PLAYER_GAME_LOGS}) GROUP BY ALL)"
)
