"""Current versions and version history of landed rows.

Every extract can land more than once: in-progress seasons are re-landed, game rows
are corrected, and some rows are exact repeats. The current version of a key is its
row with the greatest load time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.schema import LOADED_AT


def latest_versions(df: DataFrame, keys: Sequence[str], order_col: str = LOADED_AT) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``; exact repeats count once.

    Null key values form their own group, as in a GROUP BY. Rows that tie on the key and
    the order column are copies of each other, so any of them is the answer.
    The ``row_number() == 1`` filter lets Spark insert a partial group limit before the
    shuffle, so repeats are dropped map-side and each key's rows meet in one task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def version_history(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order_col: str = LOADED_AT,
) -> DataFrame:
    """Collapse landings into versions: a landing opens a version unless its values equal the current ones.

    Returns the key, ``version`` (1, 2, ...), ``valid_from``, ``valid_to`` (next version's
    start, null for the last), ``is_current`` and the value columns of each version.
    Nulls compare equal. All work is windowed per key, so no key leaves its task.
    """
    landings = df.select(*keys, order_col, *value_cols).dropDuplicates([*keys, order_col])
    w = Window.partitionBy(*keys).orderBy(order_col)
    prev = F.lag(F.struct(*value_cols)).over(w)
    changed = prev.isNull() | ~prev.eqNullSafe(F.struct(*value_cols))
    opened = landings.withColumn("_opens", changed).where("_opens").drop("_opens")
    wv = Window.partitionBy(*keys).orderBy(order_col)
    return (
        opened.withColumn("version", F.row_number().over(wv).cast("int"))
        .withColumn("valid_from", F.col(order_col))
        .withColumn("valid_to", F.lead(order_col).over(wv))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*keys, "version", "valid_from", "valid_to", "is_current", *value_cols)
    )
