"""Keep the written modeling tables up to date from new landings alone, and report what changed.

The first refresh of a run folder builds both tables. Each later one reads only landings with a later load time:
the newest of them is the current version of its key, so it replaces that team and season's row. Rows
that stay the same in every column are not reported.

A refresh writes to a folder of its own and counts once it is in the run's log. One that was stopped leaves
no trace in the tables, and the next starts from the last complete one. Without new landings, nothing is written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schema as S
from courtside.operators import columns as C
from courtside.plans import features as PF
from courtside.plans.jobs import StageLog, read_dataset, write_dataset
from courtside.session import new_run_dir
from courtside.sources.ingest import current_team_extracts, select_rows
from courtside.sources.tables import read_table

TABLES = {S.PLAYOFFS: "playoff_team_modeling_dataset", S.REGULAR_SEASON: "reg_team_modeling_dataset"}
CHANGE = "season_type string, team_id bigint, season string, change string, old_stage string, new_stage string"


def modeling_rows(landed: DataFrame, season_type: str) -> DataFrame:
    """Modeling rows of the current per-game dashboards of one season type."""
    rows = C.clean_columns(current_team_extracts(select_rows(landed, SEASON_TYPE=season_type, PER_MODE=S.PER_GAME)))
    return PF.modeling_columns(PF.add_stage_and_metrics(rows), season_type == S.PLAYOFFS)


def changed_rows(before: DataFrame, now: DataFrame, season_type: str) -> DataFrame:
    """Which rows of ``now`` are new or differ from the row of their team and season in ``before``."""
    stage = F.col(S.STAGE) if season_type == S.PLAYOFFS else F.lit(None).cast("string")
    old = before.select(F.struct(*before.columns).alias("_old"), stage.alias("old_stage"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_old.{k}")) for k in ("team_id", "season")]
    joined = now.withColumn("_new", F.struct(*now.columns)).join(old, same_key, "left").where(~F.col("_new").eqNullSafe(F.col("_old")))
    change = F.when(F.col("_old").isNull(), "added").otherwise("changed")
    return joined.select(F.lit(season_type).alias("season_type"), "team_id", "season", change.alias("change"), "old_stage", stage.alias("new_stage"))


def modeling_tables(spark: SparkSession, run_dir: str) -> dict[str, DataFrame]:
    """Both tables as of the last complete refresh, by season type."""
    done = StageLog(spark, run_dir).finished()
    return {kind: read_dataset(spark, done[max(done)][name]) for kind, name in TABLES.items()} if done else {}


def refresh_modeling_tables(landed: DataFrame, run_dir: str, until: str | None = None) -> DataFrame:
    """Bring both tables under ``run_dir`` up to the landings of load time ``until`` (by default all); returns the changes.

    One row per modeling row that was added or changed: season_type, team_id, season, change, and
    playoff_stage before and after.
    """
    spark, loaded = landed.sparkSession, F.col(S.LOADED_AT)
    log = StageLog(spark, run_dir)
    done = log.finished()
    last = done[max(done)] if done else None
    until = until or landed.agg(F.max(loaded).cast("string")).first()[0]
    limit = lambda text: F.lit(text).cast(landed.schema[S.LOADED_AT].dataType)
    fresh = landed.where((loaded > limit(last["until"]["loaded_at"])) & (loaded <= limit(until)) if last else loaded.isNull() | (loaded <= limit(until)))
    if last and fresh.isEmpty():
        return spark.createDataFrame([], CHANGE)

    attempt = f"{run_dir}/refresh/{uuid.uuid4().hex[:12]}"
    catalog, changes = {"until": {"loaded_at": until}}, []
    for kind, name in TABLES.items():
        now = read_dataset(spark, write_dataset(modeling_rows(fresh, kind), f"{attempt}/landed_{name}", None))
        before = read_dataset(spark, last[name]) if last else now.limit(0)
        change = read_dataset(spark, write_dataset(changed_rows(before, now, kind), f"{attempt}/changes_{name}", None))
        changes.append(change)
        if last and change.isEmpty():
            catalog[name] = last[name]
            continue
        keys = now.select(F.col("team_id").alias("_id"), F.col("season").alias("_season"))
        others = before.join(keys, F.col("team_id").eqNullSafe(F.col("_id")) & F.col("season").eqNullSafe(F.col("_season")), "left_anti")
        catalog[name] = write_dataset(others.unionByName(now), f"{attempt}/{name}", None)
    log.record(f"refresh-{len(done) + 1:06d}", catalog)
    return C.union_by_name(changes)


def feature_refresh_job(spark: SparkSession, root: str, run_dir: str | None = None, cutoff: str = "2025-05-15 00:00:00") -> DataFrame:
    """Teams whose modeling rows changed through landings after ``cutoff``, once the tables built up to it are refreshed."""
    landed, run = read_table(spark, root, S.TEAM_EXTRACTS), run_dir or new_run_dir(spark, "feature_refresh_job")
    refresh_modeling_tables(landed, run, cutoff)
    return refresh_modeling_tables(landed, run)
