"""Find documents that hold benchmark items, also with other numbers, names and units.

Texts are read as words without case and punctuation. Numbers, names (capitalised words inside a
sentence) and units after a number become placeholders of their kind. Windows of these templates are
joined by hash with those of the benchmark. Windows with names are also joined with the names as plain words, since
a copy in other case shows no names or other ones. Inside a match, what stands in an item's slots must be replaced
consistently: the same value everywhere by the same other value. An item is found in a document if at least
``percent`` of its windows are there with consistent slots. A document may hold an item several times with
different values, so each occurrence is judged by itself, and the document as a whole for items in scattered pieces.

An item with fewer words than a window is one window. Items and documents without words match nothing.
Rows without a ``doc_id`` are not searched, and those that repeat one count as one document. Items that repeat
an ``item_id`` count as one text. Empty tables give an empty result, and further columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import written

WINDOW = 5
UNITS = "km|cm|mm|m|miles?|feet|ft|kg|g|mg|lbs?|ml|l|litres?|hours?|h|minutes?|min|seconds?|s|days?|weeks?|months?|years?|percent|%|°|dollars?|euros?|cents?"
NAME, UNIT = "\x01", "\x02"


def marked_words(text: Column) -> Column:
    """The words of a text in lower case, with a control character before each name and unit."""
    text = F.regexp_replace(text, r"[\s\p{Z}]+", " ")
    text = F.lower(F.regexp_replace(text, r"\p{Lu}(?<=[\p{Ll},] .)", f"{NAME}$0"))
    text = F.regexp_replace(text, rf"([0-9]) ?({UNITS})(?!\p{{L}})", f"$1 {UNIT}$2")
    return F.regexp_extract_all(text, F.lit(r"\x01?\p{L}[\p{L}\p{M}]*|[0-9]+(?:[.,:/][0-9]+)*|\x02[\p{L}%°]+"), F.lit(0))


def _slot(word: Column) -> Column:
    """The placeholder of a number, name or unit, which sort before all letters; null for other words."""
    kind = F.when(word < UNIT, "<name>").when(word < "0", "<unit>").otherwise("<number>")
    return F.when(word < ":", kind)


def template_windows(rows: DataFrame, key: str, sizes: list[int]) -> DataFrame:
    """``key``, ``at``, ``window`` (a hash), ``match`` and ``slots`` (the values replaced) for the windows of every text.

    ``match`` is the hash to join by. A window with names is there twice, once with the names as plain words.
    """
    words = rows.select(key, marked_words(F.col("text")).alias("words"))
    words = words.withColumn("template", F.transform("words", lambda w: F.coalesce(_slot(w), w)))
    parts = []
    for size in sizes:
        own = words.withColumn("windows", _slots(size)).withColumn("windows", _windows(size))
        named = F.filter("windows", lambda w: F.exists(w["slots"], _is_name))
        parts.append(own.select(key, F.inline(F.concat("windows", F.transform(named, lambda w: _with_plain_names(w, size))))))
    return reduce(DataFrame.unionByName, parts).withColumn("match", F.coalesce("match", "window"))


def _is_name(word: Column) -> Column:
    return word < UNIT


def _hash(words: str, i: Column, size: int) -> Column:
    return F.xxhash64(*[F.get(words, i + k) for k in range(size)], F.lit(size))


def _slots(size: int) -> Column:
    """Place and replaced values of every window."""
    at = F.when(F.size("words") >= size, F.sequence(F.lit(0), F.size("words") - size))
    return F.transform(at, lambda i: F.struct(i.alias("at"), F.filter(F.slice("words", i + 1, size), lambda w: w < ":").alias("slots")))


def _windows(size: int) -> Column:
    """The windows with their hashes; ``match`` is left null where it equals ``window``."""

    def window(w: Column) -> Column:
        # A list of numbers has no template of its own, so it only matches the same numbers.
        own = F.when(F.size(w["slots"]) < size, _hash("template", w["at"], size)).otherwise(_hash("words", w["at"], size))
        return F.struct(w["at"].alias("at"), own.alias("window"), F.lit(None).cast("long").alias("match"), w["slots"].alias("slots"))

    return F.transform("windows", window)


def _with_plain_names(window: Column, size: int) -> Column:
    def plain(k: int) -> Column:
        word = F.get("words", window["at"] + k)
        return F.when(_is_name(word), F.substring(word, 2, 1 << 30)).otherwise(F.get("template", window["at"] + k))

    match = F.xxhash64(*[plain(k) for k in range(size)], F.lit(size))
    slots = F.filter(window["slots"], lambda w: ~_is_name(w))
    return F.struct(window["at"].alias("at"), window["window"].alias("window"), match.alias("match"), slots.alias("slots"))


def _occurrences(offset: Column, length: Column) -> Column:
    """The occurrences of an item that a matching window may belong to, by how far it has moved from its place in the item.

    Windows of an unchanged copy have all moved equally far. Words put in or left out shift the rest of a copy, which
    then still lies in one of two overlapping ranges as wide as the item. Two full copies never share a range.
    """
    ranges = [F.floor(offset / length), F.floor(offset / length + 0.5)]
    kinds = [F.lit(0), offset, *ranges]
    return F.array(*[F.struct(F.lit(k).alias("kind"), x.cast("long").alias("place")) for k, x in enumerate(kinds)])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """One row for each document and item found in it: ``doc_id``, ``item_id``, ``n_windows`` of the item and ``n_found``."""
    items = benchmark.filter("item_id is not null").select("item_id", "text")
    length = F.least(F.size(marked_words(F.col("text"))), F.lit(WINDOW))
    items = written(items.withColumn("length", length).filter("length > 0"), "benchmark-items")
    sizes = sorted(r[0] for r in items.select("length").distinct().collect()) or [WINDOW]  # at most WINDOW values
    parts = [template_windows(items.filter(F.col("length") == size), "item_id", [size]) for size in sizes]
    asked = reduce(DataFrame.unionByName, parts).withColumnsRenamed({"slots": "values", "at": "item_at"})
    asked = written(asked, "benchmark-windows")
    total = asked.groupBy("item_id").agg(F.countDistinct("window").alias("n_windows"), (F.max("item_at") + 1).alias("places"))
    texts = docs.filter("doc_id is not null").select("doc_id", "text")
    hits = template_windows(texts, "doc_id", sizes).drop("window").join(asked, "match")
    moved = (F.col("at") - F.col("item_at")).alias("moved")
    hits = written(hits.select("doc_id", "item_id", "window", moved, F.arrays_zip("values", "slots").alias("pairs")), "benchmark-hits")
    places = hits.join(total, "item_id").withColumn("copy", F.explode(_occurrences(F.col("moved"), F.col("places") + WINDOW - 1)))
    hits = places.select("doc_id", "item_id", "copy", "window", "pairs")

    key = ["doc_id", "item_id", "copy"]
    pairs = hits.select(*key, F.inline("pairs")).groupBy(*key, "values", "slots").agg(F.count("*").alias("n"))
    usual = pairs.groupBy(*key, "values").agg(F.max_by("slots", F.struct("n", "slots")).alias("slots"))
    usual = usual.groupBy(*key).agg(F.map_from_entries(F.collect_list(F.struct("values", "slots"))).alias("usual"))
    consistent = F.forall("pairs", lambda p: F.col("usual")[p["values"]] == p["slots"])
    found = hits.join(usual, key, "left").filter(consistent).groupBy(*key).agg(F.countDistinct("window").alias("n_found"))
    found = found.groupBy("doc_id", "item_id").agg(F.max("n_found").alias("n_found"))
    found = found.join(total, "item_id").filter(100 * F.col("n_found") >= percent * F.col("n_windows"))
    return found.select("doc_id", "item_id", "n_windows", "n_found")


def without_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """The documents that hold no benchmark item."""
    return docs.join(benchmark_leaks(docs, benchmark, percent).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item."""
    return benchmark_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
