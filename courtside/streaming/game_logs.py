"""Streaming jobs over the game logs: curated player box scores, team records, league daily points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from courtside import schema as S
from courtside.sources.tables import read_table, table_path
from courtside.streaming.upsert import (
    Derived,
    derived_dir,
    landed_stream,
    landing_run_dir,
    read_curated,
    read_derived,
    start_upsert,
)

TEAM_RECORDS = Derived(
    name="records",
    group_cols=("TEAM_ID", "SEASON"),
    compute=lambda rows: rows.groupBy("TEAM_ID", "SEASON").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum((F.col("WL") == "W").cast("long")).alias("wins"),
        F.sum((F.col("WL") == "L").cast("long")).alias("losses"),
    ),
    schema=StructType([
        StructField("TEAM_ID", LongType()), StructField("SEASON", StringType()),
        StructField("games", LongType()), StructField("wins", LongType()), StructField("losses", LongType()),
    ]),
)

LEAGUE_DAILY_POINTS = Derived(
    name="daily_points",
    group_cols=("LEAGUE_ID", "GAME_DATE"),
    compute=lambda rows: rows.groupBy("LEAGUE_ID", "GAME_DATE").agg(
        F.count_distinct("GAME_ID").alias("games"),
        F.count(F.lit(1)).alias("player_rows"),
        F.sum("PTS").alias("points"),
    ),
    schema=StructType([
        StructField("LEAGUE_ID", LongType()), StructField("GAME_DATE", StringType()),
        StructField("games", LongType()), StructField("player_rows", LongType()), StructField("points", LongType()),
    ]),
)


def run_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    keys: tuple[str, ...],
    run_dir: str,
    derived: tuple[Derived, ...] = (),
    files_per_batch: int | None = None,
) -> str:
    """Process everything landed under ``landing`` into ``<run_dir>/curated``; returns that path.

    Progress lives in ``<run_dir>/checkpoint``: running again resumes where the last run stopped.
    """
    target = f"{run_dir}/curated"
    query = start_upsert(
        landed_stream(spark, landing, schema, files_per_batch),
        keys,
        target,
        f"{run_dir}/checkpoint",
        derived,
    )
    query.awaitTermination()
    return target


def _landed_schema(spark: SparkSession, root: str, name: str) -> StructType:
    return read_table(spark, root, name).schema


def stream_player_game_upsert(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Player box scores streamed into a curated table keyed by game and player."""
    run = run_dir or landing_run_dir(spark, "stream_player_game_upsert", table_path(root, S.PLAYER_GAME_LOGS))
    schema = _landed_schema(spark, root, S.PLAYER_GAME_LOGS)
    target = run_stream(spark, table_path(root, S.PLAYER_GAME_LOGS), schema, S.PLAYER_GAME_KEY, run)
    return read_curated(spark, target, schema, S.PLAYER_GAME_KEY)


def stream_team_playoff_records(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Running playoff records per team and season from the team game log stream."""
    run = run_dir or landing_run_dir(spark, "stream_team_playoff_records", table_path(root, S.TEAM_GAME_LOGS))
    schema = _landed_schema(spark, root, S.TEAM_GAME_LOGS)
    target = run_stream(spark, table_path(root, S.TEAM_GAME_LOGS), schema, S.TEAM_GAME_KEY, run, (TEAM_RECORDS,))
    return read_derived(spark, derived_dir(target, TEAM_RECORDS), TEAM_RECORDS)


def stream_league_daily_points(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Games, player rows and points per league and game date from the player game log stream."""
    run = run_dir or landing_run_dir(spark, "stream_league_daily_points", table_path(root, S.PLAYER_GAME_LOGS))
    schema = _landed_schema(spark, root, S.PLAYER_GAME_LOGS)
    target = run_stream(
        spark, table_path(root, S.PLAYER_GAME_LOGS), schema, S.PLAYER_GAME_KEY, run, (LEAGUE_DAILY_POINTS,)
    )
    return read_derived(spark, derived_dir(target, LEAGUE_DAILY_POINTS), LEAGUE_DAILY_POINTS)
