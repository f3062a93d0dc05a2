"""Player analytics: the base/advanced join, coverage gaps, name variants, reconciliation, usage."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from courtside.schema import GAME_COUNT_COLUMNS, LOADED_AT

MERGE_KEYS = ("player_id", "team_id", "season")


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str], suffix: str) -> F.Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"{k}{suffix}"])
        cond = c if cond is None else cond & c
    return cond


def merge_player_stats(box: DataFrame, advanced: DataFrame, keys: Sequence[str] = MERGE_KEYS) -> DataFrame:
    """Inner join on the keys, null equal to null; shared non-key columns keep the left value.

    Output: all left columns in order, then the right-only columns in order. A key on m
    left and n right rows gives m*n rows, as any inner join does.
    """
    right_only = [c for c in advanced.columns if c not in box.columns]
    right = advanced.select(*[F.col(k).alias(f"{k}__r") for k in keys], *right_only)
    joined = box.join(right, _null_safe_on(box, right, keys, "__r"), "inner")
    return joined.select(*[box[c] for c in box.columns], *[right[c] for c in right_only])


def unmatched_left(box: DataFrame, advanced: DataFrame, keys: Sequence[str] = MERGE_KEYS) -> DataFrame:
    """Left rows with no right row of equal keys (null equal to null): what the inner join loses."""
    right = advanced.select(*[F.col(k).alias(f"{k}__r") for k in keys]).distinct()
    return box.join(right, _null_safe_on(box, right, keys, "__r"), "left_anti")


def normal_name_udf():
    """Arrow-batched name normal form (Spark has no Unicode normalisation built in).

    Built as a nested function so it travels to executors by value and needs nothing
    but the standard library there.
    """

    def normal(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda n: " ".join(ud.normalize("NFC", n).split()).casefold(), na_action="ignore")

    return F.pandas_udf(normal, StringType())


def name_variants(names: DataFrame) -> DataFrame:
    """Per player with two or more distinct raw names: sorted raw and normal forms, cosmetic or conflict.

    ``names`` holds (PLAYER_ID, PLAYER_NAME) rows. Distinct pairs are taken first, so the
    per-row Python helper runs once per distinct spelling rather than per landed row.
    """
    distinct = names.where(F.col("PLAYER_NAME").isNotNull()).select("PLAYER_ID", "PLAYER_NAME").distinct()
    normal = distinct.withColumn("_normal", normal_name_udf()(F.col("PLAYER_NAME")))
    per_player = normal.groupBy("PLAYER_ID").agg(
        F.array_sort(F.collect_set("PLAYER_NAME")).alias("raw_names"),
        F.array_sort(F.collect_set("_normal")).alias("normal_names"),
    )
    return per_player.where(F.size("raw_names") >= 2).withColumn(
        "status", F.when(F.size("normal_names") == 1, "cosmetic").otherwise("conflict")
    )


def usage_shares(player_rows: DataFrame) -> DataFrame:
    """Each player's games, minutes and attempts per team-season, and shares of the team totals."""
    per_player = player_rows.groupBy("PLAYER_ID", "TEAM_ID", "SEASON").agg(
        F.count(F.lit(1)).alias("games"), F.sum("MIN").alias("minutes"), F.sum("FGA").alias("fga")
    )
    team = Window.partitionBy("TEAM_ID", "SEASON")
    return per_player.withColumns(
        {
            "minutes_share": F.try_divide(F.col("minutes").cast("double"), F.sum("minutes").over(team)),
            "fga_share": F.try_divide(F.col("fga").cast("double"), F.sum("fga").over(team)),
        }
    )


def scoring_leaders(player_rows: DataFrame, top: int = 5) -> DataFrame:
    """Top scorers per league and season by total points, ties by PLAYER_ID; the top-k is the report."""
    totals = player_rows.groupBy("LEAGUE_ID", "SEASON", "PLAYER_ID").agg(
        F.count(F.lit(1)).alias("games"), F.sum("PTS").alias("points")
    )
    order = Window.partitionBy("LEAGUE_ID", "SEASON").orderBy(F.col("points").desc(), F.col("PLAYER_ID").asc())
    return (
        totals.withColumn("position", F.row_number().over(order).cast("int"))
        .where(F.col("position") <= top)
        .select("LEAGUE_ID", "SEASON", "position", "PLAYER_ID", "games", "points")
    )


def extract_reconciliation(extract: DataFrame, player_rows: DataFrame) -> DataFrame:
    """Totals dashboards against summed game logs per (PLAYER_ID, TEAM_ID, SEASON), keys null-safe."""
    ext = extract.select(
        "PLAYER_ID", "TEAM_ID", "SEASON",
        F.col("GP").alias("ext_gp"), F.col("PTS").alias("ext_pts"),
        F.col("REB").alias("ext_reb"), F.col("AST").alias("ext_ast"),
    )
    logs = player_rows.groupBy("PLAYER_ID", "TEAM_ID", "SEASON").agg(
        F.count(F.lit(1)).alias("log_gp"), F.sum("PTS").alias("log_pts"),
        F.sum("REB").alias("log_reb"), F.sum("AST").alias("log_ast"),
    ).withColumnsRenamed({"PLAYER_ID": "_pid", "TEAM_ID": "_tid", "SEASON": "_season"})
    cond = (
        ext["PLAYER_ID"].eqNullSafe(logs["_pid"])
        & ext["TEAM_ID"].eqNullSafe(logs["_tid"])
        & ext["SEASON"].eqNullSafe(logs["_season"])
    )
    joined = ext.withColumn("_ext", F.lit(True)).join(logs.withColumn("_log", F.lit(True)), cond, "full_outer")
    status = (
        F.when(F.col("_ext").isNull(), "missing_extract")
        .when(F.col("_log").isNull(), "missing_logs")
        .when(
            (F.col("ext_gp") == F.col("log_gp"))
            & (F.col("ext_pts") == F.col("log_pts"))
            & (F.col("ext_reb") == F.col("log_reb"))
            & (F.col("ext_ast") == F.col("log_ast")),
            "match",
        )
        .otherwise("mismatch")
    )
    return joined.select(
        F.when(F.col("_ext").isNotNull(), F.col("PLAYER_ID")).otherwise(F.col("_pid")).alias("PLAYER_ID"),
        F.when(F.col("_ext").isNotNull(), F.col("TEAM_ID")).otherwise(F.col("_tid")).alias("TEAM_ID"),
        F.when(F.col("_ext").isNotNull(), F.col("SEASON")).otherwise(F.col("_season")).alias("SEASON"),
        "ext_gp", "log_gp", "ext_pts", "log_pts", "ext_reb", "log_reb", "ext_ast", "log_ast",
        F.coalesce(status, F.lit("mismatch")).alias("status"),
    )


def restatements(landed: DataFrame, stats: Sequence[str] = GAME_COUNT_COLUMNS) -> DataFrame:
    """Per (GAME_ID, PLAYER_ID) landed at two or more load times: which statistics changed first to last."""
    values = F.struct(*stats)
    per_key = landed.groupBy("GAME_ID", "PLAYER_ID").agg(
        F.count_distinct(LOADED_AT).cast("int").alias("versions"),
        F.min(LOADED_AT).alias("first_loaded"),
        F.max(LOADED_AT).alias("last_loaded"),
        F.min_by(values, F.col(LOADED_AT)).alias("_first"),
        F.max_by(values, F.col(LOADED_AT)).alias("_last"),
    ).where(F.col("versions") >= 2)
    flags = [F.when(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")), F.lit(c)) for c in stats]
    changed = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return per_key.select("GAME_ID", "PLAYER_ID", "versions", "first_loaded", "last_loaded", changed.alias("changed"))


def late_arrivals(landed: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Rows, late rows (delay over ``late_after_days``) and the longest delay per league and season."""
    # A malformed game date gives no delay rather than failing the report.
    delay = F.datediff(F.to_date(F.col(LOADED_AT)), F.try_to_date(F.col("GAME_DATE"), "yyyy-MM-dd"))
    return (
        landed.withColumn("_delay", delay)
        .groupBy("LEAGUE_ID", "SEASON")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum((F.col("_delay") > late_after_days).cast("long")).alias("late_rows"),
            F.max("_delay").cast("int").alias("max_delay_days"),
        )
    )


def approx_distinct_players(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct players per league and season (mergeable, map-side)."""
    return rows.groupBy("LEAGUE_ID", "SEASON").agg(
        F.approx_count_distinct("PLAYER_ID", rsd).cast("long").alias("players")
    )


def approx_points_quantiles(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 of points per player game, per league and season (mergeable sketches)."""
    q = F.percentile_approx("PTS", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("LEAGUE_ID", "SEASON").agg(q.alias("_q")).select(
        "LEAGUE_ID", "SEASON",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def weighted_mean(value: str, weight: F.Column) -> F.Column:
    """Weighted mean of ``value`` over rows where it is present; null when their weights sum to 0."""
    v = F.col(value)
    return F.try_divide(F.sum(v * weight), F.sum(F.when(v.isNotNull(), weight)))


def team_player_profile(merged: DataFrame) -> DataFrame:
    """Team-season profile of the joined player table: roster size, minutes, minutes-weighted ratings.

    Each player row weighs by its playoff minutes (gp * min). Rows without a team are left out.
    """
    minutes = F.col("gp") * F.col("min")
    return (
        merged.where(F.col("team_id").isNotNull())
        .groupBy("team_id", "season")
        .agg(
            F.count(F.lit(1)).alias("players"),
            F.sum(minutes).alias("player_minutes"),
            weighted_mean("usg_pct", minutes).alias("weighted_usg_pct"),
            weighted_mean("ts_pct", minutes).alias("weighted_ts_pct"),
            weighted_mean("net_rating", minutes).alias("weighted_net_rating"),
            F.max("pie").alias("top_pie"),
        )
    )


def playoff_impact(player_rows: DataFrame) -> DataFrame:
    """Per player, team and season: games, points, per-game scoring and margin, share of team points.

    Team points are the sum over all of the team-season's player rows; the per-player table
    is small (one row per rostered player), so the team total is a window over it.
    """
    per_player = player_rows.groupBy("PLAYER_ID", "TEAM_ID", "SEASON").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("PTS").alias("points"),
        F.avg("PTS").alias("points_per_game"),
        F.avg("PLUS_MINUS").alias("plus_minus_per_game"),
    )
    team = Window.partitionBy("TEAM_ID", "SEASON")
    return per_player.withColumn(
        "points_share", F.try_divide(F.col("points").cast("double"), F.sum("points").over(team))
    )


def teammate_pairs(rows: DataFrame) -> DataFrame:
    """Per season, team and pair of players who shared a game: the team's games and wins with both, and without.

    The players of each game are listed first (a team fields a dozen or so), so pairs come from these short lists in
    the same pass that counts the team's games. What a pair played apart is the team's total less what it played together.
    The lists are brought together by team, so that a task holds each pair once and only those of its own teams.
    """
    team = ["SEASON", "TEAM_ID"]
    games = rows.groupBy(*team, "GAME_ID").agg(
        F.array_sort(F.collect_set("PLAYER_ID")).alias("_players"), F.max((F.col("WL") == "W").cast("long")).alias("_won")
    ).repartition(*team)
    later = "slice(_players, i + 2, size(_players))"
    pairs = F.expr(f"flatten(transform(_players, (a, i) -> transform({later}, b -> struct(a AS player_a, b AS player_b))))")
    together = games.select(*team, F.coalesce("_won", F.lit(0)).alias("_won"), F.inline(pairs)).groupBy(*team, "player_a", "player_b").agg(
        F.count(F.lit(1)).alias("games_together"), F.sum("_won").alias("wins_together")
    )
    totals = games.groupBy(*team).agg(F.count(F.lit(1)).alias("_games"), F.coalesce(F.sum("_won"), F.lit(0)).alias("_wins"))
    return together.join(totals, team).select(
        *team, "player_a", "player_b", "games_together", "wins_together",
        (F.col("_games") - F.col("games_together")).alias("games_apart"),
        (F.col("_wins") - F.col("wins_together")).alias("wins_apart"),
    )
