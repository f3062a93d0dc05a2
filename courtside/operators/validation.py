"""Row validation: the first failing rule gives the reason; good rows pass, bad rows are quarantined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose failure condition is true, else null (a null condition passes)."""
    expr = None
    for name, failed in rules:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def with_status(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``reason`` (first failing rule or null) and ``status`` ('ok' or 'quarantined')."""
    return df.withColumn("reason", first_failure(rules)).withColumn(
        "status", F.when(F.col("reason").isNull(), "ok").otherwise("quarantined")
    )


def _gt(a: str, b: str) -> Column:
    return F.col(a) > F.col(b)


def season_is_valid(season: Column) -> Column:
    """'YYYY-YY' whose second part is the next year mod 100."""
    start = F.substring(season, 1, 4).try_cast("int")
    end = F.substring(season, 6, 2).try_cast("int")
    return season.rlike(r"^[0-9]{4}-[0-9]{2}$") & (end == (start + 1) % 100)


def team_extract_rules() -> list[tuple[str, Column]]:
    """Rules for a landed team dashboard row, in the order they are checked."""
    c = F.col
    record_bad = (
        c("GP").isNull() | c("W").isNull() | c("L").isNull()
        | (c("GP") < 0) | (c("W") < 0) | (c("L") < 0)
        | (c("W") + c("L") != c("GP"))
    )
    counts_bad = _gt("FGM", "FGA") | _gt("FG3M", "FG3A") | _gt("FTM", "FTA") | _gt("FG3M", "FGM")
    return [
        ("null_key", c("TEAM_ID").isNull() | c("SEASON").isNull() | c("SEASON_TYPE").isNull() | c("PER_MODE").isNull()),
        ("bad_season", ~season_is_valid(c("SEASON"))),
        ("bad_type", ~c("SEASON_TYPE").isin("Playoffs", "Regular Season") | ~c("PER_MODE").isin("PerGame", "Totals")),
        ("bad_record", record_bad),
        ("bad_counts", counts_bad),
    ]


PLAYER_GAME_COUNTS = ("FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "OREB", "DREB", "REB", "AST", "STL", "BLK", "TOV", "PF", "PTS")


def player_game_rules() -> list[tuple[str, Column]]:
    """Rules for a landed player box-score row, in the order they are checked."""
    c = F.col
    date_ok = c("GAME_DATE").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(c("GAME_DATE"), "yyyy-MM-dd").isNotNull()
    negative = None
    for name in (*PLAYER_GAME_COUNTS, "MIN"):
        neg = F.coalesce(c(name) < 0, F.lit(False))
        negative = neg if negative is None else negative | neg
    return [
        ("null_key", c("GAME_ID").isNull() | c("PLAYER_ID").isNull() | c("TEAM_ID").isNull()),
        ("bad_date", ~F.coalesce(date_ok, F.lit(False))),
        ("negative", negative),
        ("made_over_attempts", _gt("FGM", "FGA") | _gt("FG3M", "FG3A") | _gt("FTM", "FTA") | _gt("FG3M", "FGM")),
        ("points", c("PTS") != F.lit(2) * c("FGM") + c("FG3M") + c("FTM")),
        ("rebounds", c("OREB").isNotNull() & c("DREB").isNotNull() & (c("REB") != c("OREB") + c("DREB"))),
        ("result", ~F.coalesce(c("WL").isin("W", "L"), F.lit(False))),
    ]


def split_and_write(checked: DataFrame, clean_path: str, quarantine_path: str, fmt: str = "parquet") -> None:
    """Write passing rows to the clean table and failing rows, with their reason, to the quarantine table.

    Each table is written by a pass of its own over the input.
    """
    checked.where(F.col("status") == "ok").drop("status", "reason").write.mode("overwrite").format(fmt).save(clean_path)
    checked.where(F.col("status") != "ok").write.mode("overwrite").format(fmt).save(quarantine_path)
