"""Season-pruned loads of the landed extracts, the selectors a statistics client would send.

Selectors (seasons, season type, per-game or totals mode, measure type, grain) are all
key columns, so filtering before taking current versions gives the same rows and lets
the filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schema as S
from courtside.operators.versions import latest_versions
from courtside.sources.tables import read_table


def select_rows(df: DataFrame, seasons: Sequence[str] | None = None, **equals: str) -> DataFrame:
    """Rows whose SEASON is listed and whose other selector columns equal the given values exactly."""
    cond = F.lit(True)
    if seasons is not None:
        cond = cond & F.col("SEASON").isin(list(seasons))
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def current_team_extracts(df: DataFrame) -> DataFrame:
    """Current version of each team dashboard row (team, season, season type, mode)."""
    return latest_versions(df, S.TEAM_EXTRACT_KEY)


def current_player_extracts(df: DataFrame) -> DataFrame:
    """Current version of each player dashboard row; a null TEAM_ID is one key value."""
    return latest_versions(df, S.PLAYER_EXTRACT_KEY)


def current_player_game_logs(df: DataFrame) -> DataFrame:
    """Latest landing of each (GAME_ID, PLAYER_ID): corrections applied, repeats removed."""
    return latest_versions(df, S.PLAYER_GAME_KEY)


def current_team_game_logs(df: DataFrame) -> DataFrame:
    """Latest landing of each (GAME_ID, TEAM_ID)."""
    return latest_versions(df, S.TEAM_GAME_KEY)


def ingest_team_stats(
    spark: SparkSession,
    root: str,
    seasons: Sequence[str] | None = None,
    per_mode: str = S.PER_GAME,
    season_type: str = S.PLAYOFFS,
) -> DataFrame:
    """Current team dashboards of the listed seasons (by default all) for one season type and mode."""
    raw = read_table(spark, root, S.TEAM_EXTRACTS)
    return current_team_extracts(select_rows(raw, seasons, SEASON_TYPE=season_type, PER_MODE=per_mode))


def ingest_player_stats(
    spark: SparkSession,
    root: str,
    seasons: Sequence[str] | None = None,
    per_mode: str = S.PER_GAME,
    season_type: str = S.PLAYOFFS,
    measure_type: str = "Base",
) -> DataFrame:
    """Current player dashboards: 'Base' box-score measures or 'Advanced' ratings."""
    tables = {"Base": S.PLAYER_BASE_EXTRACTS, "Advanced": S.PLAYER_ADVANCED_EXTRACTS}
    if measure_type not in tables:
        raise ValueError(f"measure_type must be one of {sorted(tables)}, got {measure_type!r}")
    raw = read_table(spark, root, tables[measure_type])
    return current_player_extracts(select_rows(raw, seasons, SEASON_TYPE=season_type, PER_MODE=per_mode))


def ingest_game_logs(
    spark: SparkSession,
    root: str,
    seasons: Sequence[str] | None = None,
    player_or_team: str = "P",
    season_type: str = S.PLAYOFFS,
) -> DataFrame:
    """Current game rows of players ('P') or teams ('T') for the listed seasons (by default all) and season type."""
    if player_or_team == "P":
        raw, key = read_table(spark, root, S.PLAYER_GAME_LOGS), S.PLAYER_GAME_KEY
    elif player_or_team == "T":
        raw, key = read_table(spark, root, S.TEAM_GAME_LOGS), S.TEAM_GAME_KEY
    else:
        raise ValueError(f"player_or_team must be 'P' or 'T', got {player_or_team!r}")
    # SEASON and SEASON_TYPE are fixed per game, so the filter commutes with the version pick.
    return latest_versions(select_rows(raw, seasons, SEASON_TYPE=season_type), key)
