"""Column-level cleaning: name normalisation, rank columns, prefixes, constants, completeness."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType


def normalize_name(name: str) -> str:
    """Lower-case (Unicode), trim surrounding white space, then turn each space into '_'.

    Runs of spaces are not collapsed (' A  b ' gives 'a__b') and inner tabs stay.
    """
    return name.lower().strip().replace(" ", "_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised form, keeping order, rows and values."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def check_unique_names(names: Sequence[str]) -> None:
    seen: set[str] = set()
    dupes = sorted({n for n in names if n in seen or seen.add(n)})
    if dupes:
        raise ValueError(f"column names collide after cleaning: {dupes}")


def drop_rank_columns(df: DataFrame, suffix: str = "_rank") -> DataFrame:
    """Drop columns whose (already normalised) name ends in ``suffix``; a column named 'rank' stays."""
    kept = [c for c in df.columns if not c.endswith(suffix)]
    check_unique_names(kept)
    return df.select(*[F.col(f"`{c}`") for c in kept])


def clean_columns(df: DataFrame, suffix: str = "_rank") -> DataFrame:
    """Normalise names, then drop rank columns: the cleaning applied to every raw dataset."""
    return drop_rank_columns(normalize_columns(df), suffix)


def prefix_columns(df: DataFrame, prefix: str, keep: Iterable[str]) -> DataFrame:
    """Prefix every column except those in ``keep``; values, rows and order unchanged."""
    keep = set(keep)
    return df.withColumnsRenamed({c: f"{prefix}{c}" for c in df.columns if c not in keep})


def tag(df: DataFrame, **constants: object) -> DataFrame:
    """Add or overwrite constant columns; an existing column keeps its place, new ones go last."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def numeric_columns(df: DataFrame) -> DataFrame:
    """Keep only the columns of numeric type, in their order."""
    return df.select(*[f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)])


def missing(col_name: str, data_type) -> F.Column:
    """True when the value is null, or NaN or infinite for floating-point columns."""
    c = F.col(col_name)
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return c.isNull()


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a missing value in any column; NaN and infinity count as missing."""
    cond = None
    for f in df.schema.fields:
        m = missing(f.name, f.dataType)
        cond = m if cond is None else cond | m
    return df if cond is None else df.where(~cond)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates and null-filling absent columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
