"""Team modeling tables: current dashboards, cleaned, with stage label and efficiency metrics.

The playoff modeling table holds one row per current Playoffs PerGame team row:
team_id, team_name, season, playoff_stage and the nine metrics. The regular-season
table has the same columns without playoff_stage. Everything here is one narrow stage
after the version pick, so it fuses into a single codegen span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schema as S
from courtside.functions import features as FX
from courtside.functions.stats import correlation_long, wide_correlation
from courtside.operators import columns as C
from courtside.session import new_run_dir
from courtside.sources.ingest import current_team_extracts as pick_current_teams
from courtside.sources.ingest import ingest_team_stats
from courtside.sources.tables import read_table


def cleaned_team_rows(spark: SparkSession, root: str, season_type: str, per_mode: str = S.PER_GAME) -> DataFrame:
    """Current team dashboards of one season type and mode, names cleaned, rank columns dropped."""
    return C.clean_columns(ingest_team_stats(spark, root, None, per_mode, season_type))


def add_stage_and_metrics(df: DataFrame) -> DataFrame:
    """Append playoff_stage (from w) and the nine metrics to cleaned team rows."""
    return df.withColumn(S.STAGE, FX.playoff_stage(F.col("w"))).withColumns(FX.efficiency_metrics())


def modeling_columns(df: DataFrame, with_stage: bool = True) -> DataFrame:
    """Identifiers, the stage when asked for, then the nine metrics in their fixed order."""
    stage = [S.STAGE] if with_stage else []
    return df.select(*S.ID_COLUMNS, *stage, *S.METRICS)


def playoff_modeling_table(spark: SparkSession, root: str) -> DataFrame:
    return modeling_columns(add_stage_and_metrics(cleaned_team_rows(spark, root, S.PLAYOFFS)), True)


def regular_modeling_table(spark: SparkSession, root: str) -> DataFrame:
    return modeling_columns(add_stage_and_metrics(cleaned_team_rows(spark, root, S.REGULAR_SEASON)), False)


def deep_run_flags(df: DataFrame) -> DataFrame:
    return df.withColumn(S.LABEL, FX.deep_run(F.col(S.STAGE)))


def latest_season_rows(df: DataFrame, season_col: str = "season") -> DataFrame:
    """Rows whose season equals the table's greatest season (as text); null seasons never match.

    The maximum is a one-row aggregate, so the join broadcasts a single value.
    """
    latest = df.agg(F.max(season_col).alias("_latest"))
    return df.join(F.broadcast(latest), F.col(season_col) == F.col("_latest"), "left_semi")


def augment_training(playoff: DataFrame, regular: DataFrame) -> DataFrame:
    """Playoff rows plus the latest regular season's rows, staged 'Unknown' and tagged '<season>-reg'."""
    latest_reg = latest_season_rows(regular).withColumns(
        {S.STAGE: F.lit(S.UNKNOWN_STAGE), "season": F.concat(F.col("season"), F.lit(S.REG_TAG))}
    )
    return C.union_by_name([playoff, latest_reg.select(*playoff.columns)])


def labelled_rows(playoff: DataFrame, regular: DataFrame | None) -> DataFrame:
    """augment_training, then drop incomplete rows, then the deep-run label: the model's input.

    Without ``regular``, the model learns from playoff rows only.
    """
    return deep_run_flags(C.drop_incomplete(playoff if regular is None else augment_training(playoff, regular)))


# ---------------------------------------------------------------- queries over the landed tables


def current_team_extracts(spark: SparkSession, root: str) -> DataFrame:
    """The current landed version of every team, season, season type and mode."""
    return pick_current_teams(read_table(spark, root, S.TEAM_EXTRACTS))


def normalize_columns(spark: SparkSession, root: str) -> DataFrame:
    """The team dashboards with lower-case, trimmed, underscored column names; rows unchanged."""
    return C.normalize_columns(read_table(spark, root, S.TEAM_EXTRACTS))


def drop_rank_columns(spark: SparkSession, root: str) -> DataFrame:
    """The normalised team dashboards without their precomputed rank columns."""
    return C.drop_rank_columns(C.normalize_columns(read_table(spark, root, S.TEAM_EXTRACTS)))


def playoff_stage(spark: SparkSession, root: str) -> DataFrame:
    """How far each current playoff team went, from its playoff wins."""
    rows = ingest_team_stats(spark, root, None, S.PER_GAME, S.PLAYOFFS)
    return rows.select("TEAM_ID", "SEASON", "W", FX.playoff_stage(F.col("W")).alias(S.STAGE))


def efficiency_features(spark: SparkSession, root: str) -> DataFrame:
    """Current playoff team rows, cleaned, with the nine efficiency metrics appended."""
    return cleaned_team_rows(spark, root, S.PLAYOFFS).withColumns(FX.efficiency_metrics())


def modeling_columns_query(spark: SparkSession, root: str) -> DataFrame:
    """The playoff modeling table's projection: identifiers, stage, nine metrics."""
    return playoff_modeling_table(spark, root)


def numeric_columns(spark: SparkSession, root: str) -> DataFrame:
    """The numeric columns of the playoff modeling table: team_id and the nine metrics."""
    return C.numeric_columns(playoff_modeling_table(spark, root))


def prefix_reg_columns(spark: SparkSession, root: str) -> DataFrame:
    """The regular-season modeling table with 'reg_' before every metric name."""
    return C.prefix_columns(regular_modeling_table(spark, root), S.REG_PREFIX, S.ID_COLUMNS)


def tag_season(spark: SparkSession, root: str) -> DataFrame:
    """The latest regular season's cleaned rows, tagged as an appended extract ('-reg', 'Unknown')."""
    latest = latest_season_rows(cleaned_team_rows(spark, root, S.REGULAR_SEASON))
    return C.tag(latest, playoff_stage=S.UNKNOWN_STAGE).withColumn(
        "season", F.concat(F.col("season"), F.lit(S.REG_TAG))
    )


def latest_season_rows_query(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the regular-season modeling table from its greatest season."""
    return latest_season_rows(regular_modeling_table(spark, root))


def augment_training_query(spark: SparkSession, root: str) -> DataFrame:
    """Playoff modeling rows plus the latest regular season's rows as training-only extras."""
    return augment_training(playoff_modeling_table(spark, root), regular_modeling_table(spark, root))


def drop_incomplete_query(spark: SparkSession, root: str) -> DataFrame:
    """augment_training without rows that miss any value."""
    return C.drop_incomplete(augment_training_query(spark, root))


def deep_playoff_run(spark: SparkSession, root: str) -> DataFrame:
    """The binary deep-run label of every complete training row."""
    return labelled(spark, root).select("team_id", "season", S.STAGE, S.LABEL)


def labelled(spark: SparkSession, root: str, append_regular: bool = True) -> DataFrame:
    return labelled_rows(playoff_modeling_table(spark, root), regular_modeling_table(spark, root) if append_regular else None)


def latest_season(df: DataFrame) -> DataFrame:
    """One row: the greatest season label without the regular-season tag (null if none)."""
    return df.where(~F.col("season").contains(S.REG_TAG)).agg(F.max("season").alias("season"))


def latest_season_query(spark: SparkSession, root: str) -> DataFrame:
    """The latest real season among the complete training rows."""
    return latest_season(drop_incomplete_query(spark, root))


def stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Playoff teams per season and stage, with how many of them made a deep run."""
    table = playoff_modeling_table(spark, root)
    return table.groupBy("season", S.STAGE).agg(
        F.count(F.lit(1)).alias("teams"),
        F.sum(FX.deep_run(F.col(S.STAGE))).cast("long").alias("deep_runs"),
    )


def class_balance_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Complete labelled rows and deep runs per season (including '-reg' tags)."""
    return (
        labelled(spark, root)
        .groupBy("season")
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(S.LABEL).cast("long").alias("positives"))
        .withColumn("positive_rate", F.col("positives") / F.col("rows"))
    )


def correlation_matrix(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rounded pairwise correlation of team_id and the nine metrics over the playoff modeling table.

    The matrix is written with a row label column (one column per feature) under ``out_dir``
    (a fresh run folder by default); the long form (feature_a, feature_b, corr) is returned.
    """
    columns = ["team_id", *S.METRICS]
    path = f"{out_dir or new_run_dir(spark, 'correlation_matrix')}/correlation"
    wide_correlation(correlation_long(playoff_modeling_table(spark, root), columns), columns).write.mode(
        "overwrite"
    ).parquet(path)
    wide = spark.read.parquet(path)
    return wide.select(
        F.col("feature").alias("feature_a"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("feature_b"), F.col(c).alias("corr")) for c in columns])),
    )


def correlation_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Rounded pairwise correlation of the nine metrics, separately for each season."""
    return correlation_long(playoff_modeling_table(spark, root), list(S.METRICS), by=["season"])


def regular_playoff_features(df_regular: DataFrame, df_playoff: DataFrame) -> DataFrame:
    """Regular-season metrics (reg_ prefixed) of every team next to that season's playoff outcome."""
    reg = C.prefix_columns(df_regular, S.REG_PREFIX, S.ID_COLUMNS)
    outcome = df_playoff.select(
        F.col("team_id").alias("_tid"), F.col("season").alias("_season"), F.col(S.STAGE)
    )
    joined = reg.join(
        outcome,
        reg["team_id"].eqNullSafe(outcome["_tid"]) & reg["season"].eqNullSafe(outcome["_season"]),
        "left",
    )
    return joined.select(*reg.columns, S.STAGE, FX.deep_run(F.col(S.STAGE)).alias(S.LABEL))


def regular_playoff_features_query(spark: SparkSession, root: str) -> DataFrame:
    """The forecast table: regular-season metrics with the playoff stage reached that season."""
    return regular_playoff_features(regular_modeling_table(spark, root), playoff_modeling_table(spark, root))
