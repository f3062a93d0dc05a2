"""Mix sources to target weights by repeating or leaving out whole documents.

Every source gets a target number of words. Its documents are then needed target / size times on
average, which is rarely whole. Pivotal rounding makes it whole: two documents with fractional
copies pass words between them, in a random direction that leaves each one's expectation as it
was, until one of them has a whole number. Each bucket of documents ends with at most one fraction.
These meet in the next level of a reduction tree, up to one for each source, so the words taken
from a source differ from its target by less than one document.

Null text has size 0, and a document without words is left out. A null source is a source, and comes
last. Rows of a source with the same ``doc_id`` are taken together. An empty table gives an empty
result. The result depends only on the rows and the seed. Result columns replace input columns of
the same name.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import written

BUCKET_ROWS, FAN_IN = 20_000, 1_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> list[float]:
    """Words to take from each source: ``share`` of all by weight, each at most ``most`` times its size.

    What a full source cannot take goes to the others by weight, until none is above its limit.
    """
    size, weight = np.array(sizes, dtype=float), np.array(weights, dtype=float)
    full, target = np.zeros(len(size), dtype=bool), np.zeros(len(size))
    while True:
        rest = share * size.sum() - most * size[full].sum()
        target = np.where(full, most * size, weight * rest / max(weight[~full].sum(), 1e-300))
        over = ~full & (target > most * size)
        if not over.any():
            return target.tolist()
        full |= over


def _pivot(level: int, seed: int):
    """Settle all documents of a bucket but one. ``part``: the fraction of one more copy, 0 or 1 when settled."""

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("draw", kind="stable").reset_index(drop=True)
        size, part, draw = rows["size"].tolist(), rows["part"].tolist(), rows["draw"].tolist()
        chance = np.random.default_rng([seed, level, abs(draw[0])]).random(len(rows)).tolist()
        i = 0
        for j in range(1, len(rows)):
            if not 0 < part[i] < 1:
                i = j
                continue
            if not 0 < part[j] < 1:
                continue
            up = min((1 - part[i]) * size[i], part[j] * size[j])
            down = min(part[i] * size[i], (1 - part[j]) * size[j])
            move = up if chance[j] * (up + down) < down else -down
            part[i] = _whole(part[i] + move / size[i])
            part[j] = _whole(part[j] - move / size[j])
            i = i if 0 < part[i] < 1 else j
        return rows.assign(part=part)

    return settle


def _whole(x: float) -> float:
    return round(x) if abs(x - round(x)) < 1e-9 else x


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, the times that the mix takes the document.

    ``weights`` go to the sources in code point order and repeat. The driver holds one row per source.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    items = sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"))
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    totals = sorted(totals, key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = source_targets([r["size"] for r in totals], [weights[k % len(weights)] for k in range(len(totals))], share, most)
    schema = f"source {docs.schema['source'].dataType.simpleString()}, source_size long, target double"
    per_source = docs.sparkSession.createDataFrame([(r["source"], r["size"], t) for r, t in zip(totals, targets)], schema)
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    items = items.alias("i").join(F.broadcast(per_source).alias("s"), F.col("i.source").eqNullSafe(F.col("s.source")))
    items = items.select("i.*", "source_size", "target", F.floor(wanted + 1e-9).alias("sure"), wanted.alias("wanted"))

    buckets = max([1, *(-(-r["rows"] // BUCKET_ROWS) for r in totals)])
    draw = F.xxhash64("doc_id", F.lit(seed))
    rest = items.select("doc_id", "source", "size", F.greatest(F.col("wanted") - F.col("sure"), F.lit(0.0)).alias("part"), draw.alias("draw"))
    rest = rest.filter("size > 0 and part > 1e-9").withColumn("node", F.pmod("draw", F.lit(buckets)))
    settled, level = [], 0
    while True:
        done = written(rest.groupBy("source", "node").applyInPandas(_pivot(level, seed), rest.schema), "mix-level")
        if buckets == 1:
            last = F.pmod(F.xxhash64("draw", F.lit(level)), F.lit(1 << 30)) / (1 << 30)
            settled.append(done.withColumn("part", F.when(last < F.col("part"), 1).otherwise(0)))
            break
        whole = F.col("part").isin(0.0, 1.0)
        settled.append(done.filter(whole))
        rest, buckets, level = done.filter(~whole).withColumn("node", F.floor(F.col("node") / FAN_IN)), -(-buckets // FAN_IN), level + 1
    more = settled[0].select("doc_id", "source", "part")
    for rows in settled[1:]:
        more = more.unionByName(rows.select("doc_id", "source", "part"))
    same = lambda a, b: F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    copies = F.when(F.col("i.size") > 0, F.col("sure") + F.coalesce("part", F.lit(0))).otherwise(0).cast("int").alias("copies")
    chosen = items.alias("i").join(more.alias("m"), same("i", "m"), "left").select("i.doc_id", "i.source", "source_size", "target", copies)
    docs = docs.withColumn("size", word_count(F.col("text"))).alias("d")
    return docs.join(chosen.alias("c"), same("d", "c")).select("d.*", "source_size", "target", "copies")


def mixture(docs: DataFrame) -> DataFrame:
    """The rows of the mix: every document as often as it is taken."""
    mixed = mix_sources(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text"))
    return mixed.select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix takes, next to the size and target of its source."""
    mixed = mix_sources(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
