"""The forecast table with features known before a season's playoffs begin.

To the regular-season metrics it adds defence, playoff experience from earlier seasons, and form late in the regular
season. Form comes from the landing history: a season's dashboards land several times while it is played, and the
growth between the last two landings is what happened last. Nothing of the season's own or later playoffs enters these columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside import schema as S
from courtside.functions import features as FX
from courtside.operators import columns as C
from courtside.plans import features as PF
from courtside.plans.jobs import read_dataset, write_dataset
from courtside.session import new_run_dir
from courtside.sources.ingest import select_rows
from courtside.sources.tables import read_table

EXPERIENCE = ("prior_seasons", "prior_games", "prior_wins", "prior_deep_runs")


def defensive_rating() -> Column:
    """Points allowed per 100 possessions, from lower-case columns of a team dashboard."""
    c = F.col
    return F.try_divide(F.lit(100) * (c("pts") - c("plus_minus")), c("fga") + F.lit(0.44) * c("fta") - c("oreb") + c("tov"))


def late_form(totals: DataFrame) -> DataFrame:
    """Per team and season: games and share of wins between the last two landings of its running totals.

    Both are null if it landed once or played no games in between. Repeated landings count once.
    """
    key = ["TEAM_ID", "SEASON"]
    newest = Window.partitionBy(*key).orderBy(F.col(S.LOADED_AT).desc())
    last_two = totals.withColumn("_age", F.dense_rank().over(newest)).where("_age <= 2")
    state = F.struct(S.LOADED_AT, "GP", "W")
    ends = last_two.groupBy(*key).agg(F.max(state).alias("_last"), F.min(state).alias("_before"))
    games, wins = (F.col(f"_last.{c}") - F.col(f"_before.{c}") for c in ("GP", "W"))
    return ends.select(
        F.col("TEAM_ID").alias("team_id"), F.col("SEASON").alias("season"),
        F.when(games > 0, games).cast("long").alias("late_games"), F.when(games > 0, wins / games).alias("late_win_pct"),
    )


def forecast_features(regular: DataFrame, playoffs: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per regular-season row, with its outcome and the added features.

    ``regular``, ``playoffs``: cleaned current per-game dashboards; ``totals``: every landing of the regular season's totals.
    """
    metrics = regular.withColumns(FX.efficiency_metrics()).withColumn("defensive_rating", defensive_rating())
    own = C.prefix_columns(metrics.select(*S.ID_COLUMNS, *S.METRICS, "defensive_rating"), S.REG_PREFIX, S.ID_COLUMNS).withColumn("_regular", F.lit(True))
    stage = FX.playoff_stage(F.col("w"))
    reached = playoffs.select(F.col("team_id").alias("_team"), F.col("season").alias("_season"), "gp", "w", stage.alias(S.STAGE))
    both = own.join(reached, F.col("team_id").eqNullSafe(F.col("_team")) & F.col("season").eqNullSafe(F.col("_season")), "full")
    # A team may have reached the playoffs in a season whose regular-season row is missing; it still gained experience.
    earlier = Window.partitionBy(F.coalesce("team_id", "_team")).orderBy(F.coalesce("season", "_season")).rowsBetween(Window.unboundedPreceding, -1)
    counted = (F.when(F.col("gp").isNotNull(), 1), F.col("gp"), F.col("w"), FX.deep_run(F.col(S.STAGE)))
    experience = {name: F.coalesce(F.sum(value).over(earlier), F.lit(0)).cast("long") for name, value in zip(EXPERIENCE, counted)}
    rows = both.withColumns(experience).where("_regular").withColumn(S.LABEL, FX.deep_run(F.col(S.STAGE)))
    form = late_form(totals).withColumnsRenamed({"team_id": "_form_team", "season": "_form_season"})
    rows = rows.join(form, F.col("team_id").eqNullSafe(F.col("_form_team")) & F.col("season").eqNullSafe(F.col("_form_season")), "left")
    reg = [f"{S.REG_PREFIX}{m}" for m in S.METRICS]
    return rows.select(*S.ID_COLUMNS, *reg, S.STAGE, S.LABEL, "reg_defensive_rating", *EXPERIENCE, "late_games", "late_win_pct")


def forecast_feature_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The forecast table with defensive rating, late-season form and playoff experience; it is written, replacing an earlier one."""
    totals = select_rows(read_table(spark, root, S.TEAM_EXTRACTS), SEASON_TYPE=S.REGULAR_SEASON, PER_MODE=S.TOTALS)
    regular, playoffs = (PF.cleaned_team_rows(spark, root, kind) for kind in (S.REGULAR_SEASON, S.PLAYOFFS))
    path = f"{out_dir or new_run_dir(spark, 'forecast_feature_job')}/forecast_features"
    return read_dataset(spark, write_dataset(forecast_features(regular, playoffs, totals), path, None))
