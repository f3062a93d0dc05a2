"""Quality rules whose thresholds follow the data: quantile sketches per language and source.

Each document gets a few ratios (symbols per word, repeated lines, repeated passages, word length).
A mergeable quantile sketch (counts in bins whose width grows in proportion to the value) holds
their distribution for every language and source. A document is rejected if a ratio lies far
above the middle half of its own group or of its language. The upper end of the middle half is mirrored from the lower one,
so that junk in less than half of a group does not move the limit far. Two fixed rules, too few
words and mostly repeated passages, hold everywhere.

Null text counts as a text without words and is rejected. Null languages and sources form groups
of their own. Repeated rows each get the same verdict. An empty table gives an empty result. The
columns ``counts`` and ``kept`` replace columns of these names; all others pass unchanged.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.tables import written
from courtside.llm.words import Texts, mix, pieces, windows

WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stutters")
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: The least width of a group's middle half, so that a uniform group does not reject small deviations.
RATIOS = {"symbols_per_word": 0.02, "dup_line_share": 0.1, "repeat_share": 0.1, "stutter_share": 0.02, "word_length": 0.5}


def _seen_before(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of keys within their document: whether each equals an earlier one, and whether it equals any other."""
    keys = mix(hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = np.concatenate([[False], np.diff(keys[order]) == 0, [False]])
    again, shared = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    again[order] = same[:-1] if len(keys) else False
    shared[order] = same[:-1] | same[1:] if len(keys) else False
    return again, shared


def text_counts(texts: Texts) -> list[np.ndarray]:
    """The values of COUNTS for each document."""
    starts, ends, first_line = texts.lines()
    line_owner = np.repeat(np.arange(len(texts)), np.diff(first_line))
    has_word = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    again, _ = _seen_before(line_owner[has_word], texts.hashes(starts[has_word], ends[has_word]))
    dup_lines = np.bincount(line_owner[has_word][again], minlength=len(texts))
    words, owners = texts.hashes(), texts.owners()
    stutter = np.concatenate([[False], (words[1:] == words[:-1]) & (owners[1:] == owners[:-1])])[: len(words)]
    keys, at = windows(texts, words, WINDOW)
    _, shared = _seen_before(owners[at], keys)
    cover = np.zeros(len(texts.starts) + 1, dtype=np.int64)
    np.add.at(cover, at[shared], 1)
    np.add.at(cover, at[shared] + WINDOW, -1)
    repeated = texts.per_document(np.cumsum(cover)[:-1] > 0)
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[texts.data], dtype=np.int64)])
    chars = texts.per_document(texts.characters(texts.starts, texts.ends))
    return [texts.counts(), chars, np.diff(symbols[texts.offsets]), dup_lines, repeated, np.diff(first_line), texts.per_document(stutter)]


def _counted(column: pa.Array) -> pa.Array:
    parts = [text_counts(texts) for _, _, texts in pieces(column, lower=False)]
    values = [np.concatenate(x).astype(np.int64) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(COUNTS)
    return pa.StructArray.from_arrays([pa.array(x) for x in values], names=list(COUNTS))


def counts_of(text: Column) -> Column:
    """A struct with the values of COUNTS for a text column; null counts as a text without words."""
    kind = ", ".join(f"{name}: bigint" for name in COUNTS)
    return F.arrow_udf(_counted, f"struct<{kind}>").asNondeterministic()(text)


def ratios() -> dict[str, Column]:
    words = F.greatest(F.col("counts.n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col("counts.n_symbols") / words,
        "dup_line_share": F.col("counts.n_dup_lines") / F.col("counts.n_lines"),
        "repeat_share": F.col("counts.n_repeat_words") / words,
        "stutter_share": F.col("counts.n_stutters") / words,
        "word_length": F.col("counts.word_chars") / words,
    }


def base_failed(min_words: int = 20, max_repeat_percent: int = 30) -> Column:
    n, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    return (n < min_words) | (100 * repeated > max_repeat_percent * n)


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``counts`` with the values of COUNTS."""
    return docs.withColumn("counts", counts_of(F.col(text)))


#: Bins of the quantile sketch: the first ends at LEAST, and each further one is STEP times as wide.
LEAST, STEP = 1e-3, 1.05


def quantile_sketches(rows: DataFrame) -> DataFrame:
    """Rows per bin of every ratio, for each language and source. Sketches merge by adding counts."""
    binned = [
        F.struct(
            F.lit(name).alias("ratio"),
            F.when(value <= LEAST, 0).otherwise(F.ceil(F.log(value / LEAST) / math.log(STEP))).cast("int").alias("bin"),
        )
        for name, value in ratios().items()
    ]
    each = rows.select("lang", "source", F.explode(F.array(*binned)).alias("x"))
    return each.groupBy("lang", "source", "x.ratio", "x.bin").agg(F.count("*").alias("n"))


def adaptive_limits(measured_docs: DataFrame, width: float, min_rows: int) -> DataFrame:
    """The highest accepted value of every ratio for each language and source.

    A group with fewer than ``min_rows`` rows takes the merged sketch of its language, and a
    language with fewer takes that of all rows. No group's limit exceeds that of its language.
    """
    own = written(quantile_sketches(measured_docs.filter(~base_failed())), "quality-sketches")
    keys = ["lang", "source", "ratio"]
    tops = []
    for level in (["lang", "source"], ["lang"], []):
        merged = own.groupBy(*level, "ratio", "bin").agg(F.sum("n").alias("n"))
        group = Window.partitionBy(*level, "ratio")
        ranked = merged.withColumn("upto", F.sum("n").over(group.orderBy("bin"))).withColumn("rows", F.sum("n").over(group))
        at = lambda q: F.min(F.when(F.col("upto") >= q * F.col("rows"), LEAST * F.pow(F.lit(STEP), F.col("bin"))))
        floor = F.create_map(*[F.lit(x) for pair in RATIOS.items() for x in pair])[F.col("ratio")]
        top = ranked.groupBy(*level, "ratio").agg(F.first("rows").alias("rows"), at(0.25).alias("low"), at(0.5).alias("middle"))
        half = F.col("middle") - F.col("low")
        limit = F.col("middle") + half + width * F.greatest(2 * half, floor)
        tops.append(top.select(*level, "ratio", F.when(F.col("rows") >= min_rows, limit).alias(f"limit{len(level)}"), limit.alias("any")))
    groups = own.select(*keys).distinct().alias("g")
    same = lambda names: reduce(and_, [F.col(f"g.{n}").eqNullSafe(F.col(f"t.{n}")) for n in names])
    for top, names in zip(tops, (keys, ["lang", "ratio"], ["ratio"])):
        last = "any" if names == ["ratio"] else top.columns[-2]
        top = top.select(*names, F.col(last).alias(f"by{len(names)}")).alias("t")
        groups = groups.join(top, same(names), "left").select("g.*", f"t.by{len(names)}").alias("g")
    chosen = groups.select(*keys, F.coalesce(F.least("by3", "by2"), "by1").alias("top"))
    return chosen.groupBy("lang", "source").agg(F.map_from_entries(F.collect_list(F.struct("ratio", "top"))).alias("tops"))


def verdicts(docs: DataFrame, width: float = 6.0, min_rows: int = 200) -> DataFrame:
    """Add the boolean ``kept`` to measured documents.

    ``width``: how many times the width of the middle half a ratio may lie above it.
    """
    limits = written(adaptive_limits(docs, width, min_rows), "quality-limits").alias("limits")
    docs = docs.drop("kept").alias("docs")
    same = F.col("docs.lang").eqNullSafe(F.col("limits.lang")) & F.col("docs.source").eqNullSafe(F.col("limits.source"))
    above = [F.coalesce(value > F.col("limits.tops")[name], F.lit(False)) for name, value in ratios().items()]
    kept = ~base_failed() & ~reduce(or_, above)
    return docs.join(limits, same, "left").select("docs.*", kept.alias("kept"))


def accepted(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep."""
    rows = measured(docs.select(F.struct("*").alias("row"), "lang", "source", "text")).drop("text")
    return verdicts(written(rows, "quality-counts")).filter("kept").select("row.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang", "source", "text")
    rated = verdicts(written(measured(docs).drop("text"), "quality-counts"))
    return rated.select("doc_id", *(f"counts.{c}" for c in COUNTS[:5]), base_failed().alias("base_failed"), "kept")
