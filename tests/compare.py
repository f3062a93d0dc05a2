"""Order-free comparison of Spark rows with DuckDB rows, with a relative tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "leagues", "team_season_extracts", "player_base_extracts", "player_advanced_extracts",
    "player_game_logs", "team_game_logs",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return None
        return float(f"{f:.9g}") + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str) -> None:
    """Same column names and the same multiset of rows (doubles to nine significant digits)."""
    result = con.execute(sql)
    duck_cols = [d[0] for d in result.description]
    duck_rows = result.fetchall()
    assert list(spark_df.columns) == duck_cols, (list(spark_df.columns), duck_cols)
    got = normalise(spark_df.collect())
    want = normalise(duck_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
