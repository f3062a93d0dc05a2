"""Small helpers that the operators share: intermediate tables and clashing column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    The rows then survive the loss of an executor and are not computed again by each use.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def narrow(df: DataFrame, name: str, rows: int = 1 << 21) -> DataFrame:
    """Write the distinct keys of a few documents, for joins with the texts.

    Up to so many ``rows`` go whole to every executor, so that such a join leaves the texts where they are. More are shuffled.
    """
    df = written(df.distinct(), name)
    return F.broadcast(df) if df.count() <= rows else df
