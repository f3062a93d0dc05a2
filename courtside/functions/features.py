"""Playoff stage, deep-run label and the nine team efficiency metrics as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.schema import DEEP_STAGES, STAGE_BINS


def playoff_stage(wins: Column) -> Column:
    """Stage reached from playoff wins, bins closed on the right; outside (-1, 20] or null gives null."""
    expr = None
    for low, high, label in STAGE_BINS:
        cond = (wins > low) & (wins <= high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def deep_run(stage: Column) -> Column:
    """1 when the stage is Conference Finals or later, otherwise 0 (null and 'Unknown' included)."""
    return F.when(stage.isin(*DEEP_STAGES), F.lit(1)).otherwise(F.lit(0)).cast("int")


def efficiency_metrics() -> dict[str, Column]:
    """The nine metrics over lower-case team columns; a zero or null denominator gives null.

    Operation order follows the metric definitions so doubles come out bit-identical.
    """
    c = F.col
    return {
        "effective_field_goal_pct": F.try_divide(c("fgm") + F.lit(0.5) * c("fg3m"), c("fga")),
        "turnover_ratio": F.try_divide(
            c("tov") * F.lit(100), c("fga") + c("fta") * F.lit(0.44) + c("ast") + c("tov")
        ),
        "offensive_rebound_rate": F.try_divide(c("oreb"), c("reb")),
        "assist_turnover_ratio": F.try_divide(c("ast"), c("tov")),
        "three_point_rate": F.try_divide(c("fg3a"), c("fga")),
        "free_throw_rate": F.try_divide(c("fta"), c("fga")),
        "rebound_rate": F.try_divide(c("reb"), c("min")),
        "defensive_rebound_rate": F.try_divide(c("dreb"), c("reb")),
        "net_rating_proxy": c("plus_minus").cast("double"),
    }
