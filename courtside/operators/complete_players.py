"""Join player base and advanced statistics so that no player and season is lost.

The plain inner join loses players with few minutes, who have no advanced row, and rows whose team id is missing on one side.
Here missing team ids are recovered from the game logs before the current version of each key is picked, and
keys found on one side only stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.versions import latest_versions
from courtside.schema import LOADED_AT

KEY = ["PLAYER_ID", "TEAM_ID", "SEASON"]
#: What identifies a player's team in a season where its id is missing.
SPELLED = ["PLAYER_ID", "SEASON", "TEAM_ABBREVIATION"]


def known_teams(game_logs: DataFrame, extracts: list[DataFrame]) -> DataFrame:
    """The team id behind each player, season and abbreviation that some extract lacks one for, if the game logs hold exactly one."""
    asked = None
    for rows in extracts:
        lacking = rows.where(F.col("TEAM_ID").isNull()).select(*SPELLED)
        asked = lacking if asked is None else asked.unionByName(lacking)
    played = game_logs.select(*SPELLED, "TEAM_ID").join(asked.distinct(), SPELLED, "left_semi")
    teams = played.groupBy(*SPELLED).agg(F.min("TEAM_ID").alias("_known"), F.max("TEAM_ID").alias("_other"))
    return teams.where("_known = _other").drop("_other")


def current_with_teams(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The newest row of each player, team and season once team ids are recovered; at equal load times a landed id wins."""
    recovered = F.col("TEAM_ID").isNull() & F.col("_known").isNotNull()
    found = rows.join(known, SPELLED, "left").withColumns(
        {"_recovered": recovered, "TEAM_ID": F.coalesce("TEAM_ID", "_known"), "_newest": F.struct(F.col(LOADED_AT), ~recovered)}
    )
    return latest_versions(found, KEY, "_newest")


def complete_player_stats(base: DataFrame, advanced: DataFrame, game_logs: DataFrame) -> DataFrame:
    """One row per player, team and season found in either extract (of one mode), and what each side knows of it."""
    known = known_teams(game_logs, [base, advanced])
    sides = [current_with_teams(rows, known).select(F.struct("*").alias(name)) for rows, name in ((base, "b"), (advanced, "a"))]
    same_key = [F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in KEY]

    def either(column: str) -> F.Column:
        return F.when(F.col("b").isNotNull(), F.col(f"b.{column}")).otherwise(F.col(f"a.{column}"))

    return sides[0].join(sides[1], same_key, "full").select(
        *[either(k).alias(k.lower()) for k in (*KEY, "PLAYER_NAME")],
        F.col("b").isNotNull().alias("has_base"),
        F.col("a").isNotNull().alias("has_advanced"),
        (F.coalesce("b._recovered", F.lit(False)) | F.coalesce("a._recovered", F.lit(False))).alias("team_recovered"),
        *[F.col(f"b.{c}").alias(c.lower()) for c in ("GP", "MIN", "PTS")],
        *[F.col(f"a.{c}").alias(c.lower()) for c in ("OFF_RATING", "DEF_RATING", "USG_PCT")],
    )
