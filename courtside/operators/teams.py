"""Team dashboard analytics: rebrands, league summaries, mode consistency, reconciliation, stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside import schema as S

ROUND_STAGES = ((1, "First Round"), (2, "Second Round"), (3, "Conference Finals"), (4, "Finals"), (5, "Champion"))


def team_rebrands(rows: DataFrame) -> DataFrame:
    """Seasons whose TEAM_NAME differs (exact text) from the team's previous present season."""
    order = Window.partitionBy("TEAM_ID").orderBy("SEASON")
    return (
        rows.select("TEAM_ID", "SEASON", F.lag("TEAM_NAME").over(order).alias("old_name"), F.col("TEAM_NAME").alias("new_name"))
        .where(F.col("old_name").isNotNull() & (F.col("old_name") != F.col("new_name")))
    )


def league_season_summary(current: DataFrame, leagues: DataFrame) -> DataFrame:
    """Per league and season with regular-season rows: teams, playoff teams, scoring and three-point share."""
    per_game = current.where(F.col("PER_MODE") == S.PER_GAME)
    reg = F.col("SEASON_TYPE") == S.REGULAR_SEASON
    played = reg & (F.col("GP") > 0)
    rate_ok = played & (F.col("FGA") > 0) & F.col("FG3A").isNotNull()
    summary = per_game.groupBy("LEAGUE_ID", "SEASON").agg(
        F.sum(reg.cast("long")).alias("teams"),
        F.sum((F.col("SEASON_TYPE") == S.PLAYOFFS).cast("long")).alias("playoff_teams"),
        F.avg(F.when(played, F.col("PTS"))).alias("avg_pts"),
        F.avg(F.when(rate_ok, F.col("FG3A") / F.col("FGA"))).alias("three_point_rate"),
    ).where(F.col("teams") > 0)
    names = leagues.select("LEAGUE_ID", "LEAGUE_NAME")
    return summary.join(names, "LEAGUE_ID", "left").select(
        "LEAGUE_ID", "SEASON", "LEAGUE_NAME", "teams", "playoff_teams", "avg_pts", "three_point_rate"
    )


def per_mode_consistency(current: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Pair PerGame and Totals rows per (TEAM_ID, SEASON, SEASON_TYPE) and check they agree."""
    stats = ("GP", "W", "PTS", "FGA", "REB")

    def mode(m: str, c: str) -> F.Column:
        return F.max(F.when(F.col("PER_MODE") == m, F.col(c))).alias(f"{m}_{c}")

    pairs = current.groupBy("TEAM_ID", "SEASON", "SEASON_TYPE").agg(
        F.sum((F.col("PER_MODE") == S.PER_GAME).cast("int")).alias("_pg"),
        F.sum((F.col("PER_MODE") == S.TOTALS).cast("int")).alias("_tot"),
        *[mode(m, c) for m in (S.PER_GAME, S.TOTALS) for c in stats],
    )
    def pg(c: str) -> F.Column:
        return F.col(f"{S.PER_GAME}_{c}")

    def tot(c: str) -> F.Column:
        return F.col(f"{S.TOTALS}_{c}")

    within = None
    zeros = (tot("GP") == 0)
    for c in ("PTS", "FGA", "REB"):
        ok = F.abs(pg(c) - F.try_divide(tot(c), tot("GP"))) <= F.lit(tolerance + 1e-9)
        within = ok if within is None else within & ok
        zeros = zeros & (pg(c) == 0) & (tot(c) == 0)
    agree = (pg("GP") == tot("GP")) & (pg("W") == tot("W")) & (F.coalesce(within, F.lit(False)) | F.coalesce(zeros, F.lit(False)))
    status = (
        F.when((F.col("_pg") == 0) | (F.col("_tot") == 0), "unpaired")
        .when(F.coalesce(agree, F.lit(False)), "ok")
        .otherwise("mismatch")
    )
    return pairs.select(
        "TEAM_ID", "SEASON", "SEASON_TYPE",
        pg("GP").alias("gp_per_game"), tot("GP").alias("gp_totals"), status.alias("status"),
    )


def dashboard_reconciliation(dashboards: DataFrame, team_rows: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Playoff dashboards against team game logs per (TEAM_ID, SEASON): games, wins and points."""
    dash = dashboards.select(
        "TEAM_ID", "SEASON", F.col("GP").alias("dash_gp"), F.col("W").alias("dash_w"), F.col("PTS").alias("dash_pts"),
        F.lit(True).alias("_dash"),
    )
    logs = team_rows.groupBy("TEAM_ID", "SEASON").agg(
        F.count(F.lit(1)).alias("log_gp"),
        F.sum((F.col("WL") == "W").cast("long")).alias("log_w"),
        F.avg("PTS").alias("log_pts"),
    ).withColumn("_log", F.lit(True))
    joined = dash.join(logs, ["TEAM_ID", "SEASON"], "full_outer")
    status = (
        F.when(F.col("_dash").isNull(), "missing_dashboard")
        .when(F.col("_log").isNull(), "missing_logs")
        .when(
            (F.col("dash_gp") == F.col("log_gp"))
            & (F.col("dash_w") == F.col("log_w"))
            & (F.abs(F.col("dash_pts") - F.col("log_pts")) <= F.lit(tolerance + 1e-9)),
            "match",
        )
        .otherwise("mismatch")
    )
    return joined.select(
        "TEAM_ID", "SEASON", "dash_gp", "log_gp", "dash_w", "log_w", "dash_pts", "log_pts",
        F.coalesce(status, F.lit("mismatch")).alias("status"),
    )


def stage_for_round(round_reached: F.Column) -> F.Column:
    """Stage a 16-team bracket gives the round a team reached (1 First Round ... 5 Champion)."""
    expr = None
    for rnd, label in ROUND_STAGES:
        cond = round_reached == rnd
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def stage_consistency(playoff_table: DataFrame, series: DataFrame, dashboards: DataFrame, leagues: DataFrame) -> DataFrame:
    """Wins-based stage against series won; bracket rounds from the league's playoff bracket size."""
    won = series.where(F.col("winner").isNotNull()).groupBy(
        F.col("winner").alias("team_id"), F.col("SEASON").alias("season")
    ).agg(F.count(F.lit(1)).alias("series_won"))
    league_of = dashboards.select(F.col("TEAM_ID").alias("team_id"), F.col("SEASON").alias("season"), "LEAGUE_ID")
    brackets = leagues.select("LEAGUE_ID", F.round(F.log2(F.col("PLAYOFF_TEAMS"))).cast("int").alias("bracket_rounds"))
    rows = (
        playoff_table.select("team_id", "season", "w", S.STAGE)
        .join(won, ["team_id", "season"], "left")
        .withColumn("series_won", F.coalesce(F.col("series_won"), F.lit(0)).cast("long"))
        .join(league_of, ["team_id", "season"], "left")
        .join(brackets, "LEAGUE_ID", "left")
    )
    expected = stage_for_round(F.col("series_won") + 1)
    return rows.select(
        "team_id", "season", "w", S.STAGE, "series_won", "bracket_rounds",
        F.col(S.STAGE).eqNullSafe(expected).alias("consistent"),
    )
