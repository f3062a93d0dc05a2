"""Queries over player dashboards and player game logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schema as S
from courtside.operators import columns as C
from courtside.operators import complete_players
from courtside.operators import players as PL
from courtside.operators.validation import player_game_rules, split_and_write, with_status
from courtside.plans.games import current_player_game_logs
from courtside.session import new_run_dir
from courtside.sources import ingest
from courtside.sources.tables import read_table


def cleaned_player_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Current PerGame playoff base and advanced dashboards, names cleaned, rank columns dropped."""
    box = C.clean_columns(ingest.ingest_player_stats(spark, root, measure_type="Base"))
    adv = C.clean_columns(ingest.ingest_player_stats(spark, root, measure_type="Advanced"))
    return box, adv


def merge_player_stats(spark: SparkSession, root: str) -> DataFrame:
    """Base and advanced player statistics joined on player, team and season (base wins on overlap)."""
    box, adv = cleaned_player_tables(spark, root)
    return PL.merge_player_stats(box, adv)


def advanced_coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Base rows the inner player join loses because no advanced row matches."""
    box, adv = cleaned_player_tables(spark, root)
    return PL.unmatched_left(box, adv).select("player_id", "team_id", "season", "league_id", "gp", "min")


def player_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Players whose name is written differently across tables: cosmetic variants or real conflicts."""
    names = C.union_by_name(
        [
            read_table(spark, root, t).select("PLAYER_ID", "PLAYER_NAME")
            for t in (S.PLAYER_BASE_EXTRACTS, S.PLAYER_ADVANCED_EXTRACTS, S.PLAYER_GAME_LOGS)
        ]
    )
    return PL.name_variants(names)


def player_usage_shares(spark: SparkSession, root: str) -> DataFrame:
    """Each player's share of the team's playoff minutes and field-goal attempts."""
    return PL.usage_shares(current_player_game_logs(spark, root))


def playoff_scoring_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Top five playoff scorers per league and season."""
    return PL.scoring_leaders(current_player_game_logs(spark, root), 5)


def player_extract_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Totals dashboards against the sums of the player game logs."""
    raw = read_table(spark, root, S.PLAYER_BASE_EXTRACTS)
    extract = ingest.current_player_extracts(raw.where(F.col("PER_MODE") == S.TOTALS))
    return PL.extract_reconciliation(extract, current_player_game_logs(spark, root))


def restatement_log(spark: SparkSession, root: str) -> DataFrame:
    """Player game rows landed again with changed values, and which statistics changed."""
    return PL.restatements(read_table(spark, root, S.PLAYER_GAME_LOGS))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Late player game rows and the longest delay per league and season, over every landing."""
    return PL.late_arrivals(read_table(spark, root, S.PLAYER_GAME_LOGS))


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct players per league and season.

    Every landing of a (game, player) key carries the same league, season and player, so the
    distinct set equals that of the current rows; the estimate skips the version pick and its
    shuffle of the largest table.
    """
    rows = read_table(spark, root, S.PLAYER_GAME_LOGS).select("LEAGUE_ID", "SEASON", "PLAYER_ID")
    return PL.approx_distinct_players(rows)


def approx_points_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of points per player game."""
    return PL.approx_points_quantiles(current_player_game_logs(spark, root))


def check_game_logs(landed: DataFrame) -> DataFrame:
    return with_status(landed, player_game_rules())


def game_log_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Status and reason of every landed player game row; clean and quarantine tables are written."""
    checked = check_game_logs(read_table(spark, root, S.PLAYER_GAME_LOGS))
    out = out_dir or new_run_dir(spark, "game_log_validation")
    split_and_write(checked, f"{out}/clean", f"{out}/quarantine")
    written = spark.read.parquet(f"{out}/clean").select("GAME_ID", "PLAYER_ID", S.LOADED_AT).withColumns(
        {"status": F.lit("ok"), "reason": F.lit(None).cast("string")}
    )
    bad = spark.read.parquet(f"{out}/quarantine").select("GAME_ID", "PLAYER_ID", S.LOADED_AT, "status", "reason")
    return written.unionByName(bad)


def team_player_profile(spark: SparkSession, root: str) -> DataFrame:
    """Minutes-weighted player ratings of each playoff team-season, next to how far the team went."""
    from courtside.functions.features import deep_run
    from courtside.plans.features import playoff_modeling_table

    profile = PL.team_player_profile(merge_player_stats(spark, root))
    outcome = playoff_modeling_table(spark, root).select("team_id", "season", S.STAGE)
    return profile.join(outcome, ["team_id", "season"], "left").withColumn(S.LABEL, deep_run(F.col(S.STAGE)))


def player_playoff_impact(spark: SparkSession, root: str) -> DataFrame:
    """Each player's playoff scoring, margin per game and share of the team's points per season."""
    return PL.playoff_impact(current_player_game_logs(spark, root))


def teammate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How each team fared with two teammates both playing, and otherwise, for every pair of teammates."""
    return PL.teammate_pairs(current_player_game_logs(spark, root))


def complete_player_stats(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Base and advanced statistics of every player, team and season in either extract; the table is written."""
    base, advanced = (read_table(spark, root, t).where(F.col("PER_MODE") == S.PER_GAME) for t in (S.PLAYER_BASE_EXTRACTS, S.PLAYER_ADVANCED_EXTRACTS))
    path = f"{out_dir or new_run_dir(spark, 'complete_player_stats')}/complete_player_stats"
    joined = complete_players.complete_player_stats(base, advanced, read_table(spark, root, S.PLAYER_GAME_LOGS))
    joined.write.mode("overwrite").parquet(path)
    return spark.read.schema(joined.schema).parquet(path)
