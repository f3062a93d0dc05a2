"""Find all documents whose sets of word n-grams are similar, and the groups that these links form.

Works like a token-group matrix: similar documents are put into groups, the union of what a group's
members have beside its center is stored by n-gram, and a document is compared with the members of
a group only if its overlap with that union can make them similar.

1. Documents with equal sets count once.
2. Each set is cut into parts by the hashes of its n-grams, so many that similar sets have more than half of them in common. A
   document of which fewer parts occur elsewhere has no partner. For the others, only the rarest parts that a partner can't all lack
   count, so passages that many documents share bring none together. A Bloom filter of one bit for each byte of text
   leaves out most parts that occur once; past its greatest size more of them are counted exactly instead.
3. Documents that share such a part form a group. Its center is the one that shares most. Each is compared
   with the center, and those that are similar to it are connected without comparing them in pairs.
4. For the others, the n-grams by which members differ from the center are the rows of the matrix.
   They bound the overlap, and only pairs that share one of the rarest differences are compared.

No similar pair is missed: it shares a part, so both are compared with one center in step 3, and unless
both are similar to it, step 4 meets them.

A text with fewer words than n has its whole sequence as only n-gram. A null or blank text has none
and is linked with nothing. Rows that repeat a ``doc_id`` are one document with several texts, in one group. Rows
without a ``doc_id`` are not linked. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.filters import SLICE_BITS, maybe_repeated, seen_again
from courtside.llm.tables import narrow, written
from courtside.llm.words import Texts, mix, pieces, windows

CLASS_RATIO = 1.5


def shingle_sets(texts: Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The document and hash of every distinct n-gram, in this order."""
    words, counts = texts.hashes(), texts.counts()
    grams, at = windows(texts, words, n)
    owners, values = [texts.owners()[at]], [grams]
    for size in range(1, n):
        docs = np.flatnonzero(counts == size)
        whole = mix(words[texts.first[docs]] + np.uint64(size))
        for k in range(1, size):
            whole = mix(whole * np.uint64(0xD6E8FEB86659FD93) + words[texts.first[docs] + k])
        owners.append(docs)
        values.append(whole)
    owner, value = np.concatenate(owners), np.concatenate(values)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.concatenate([[True], (np.diff(owner) != 0) | (np.diff(value) != 0)])[: len(value)]
    return owner[new], value[new]


class Parts:
    """How sets are cut, for sets that are similar if their Jaccard similarity is at least ``percent`` / 100.

    Two sets are compared in the size class of the larger one, so a set is also cut for the class of
    its largest partner. Similar sets of a class have at most d differences. Each of them changes one part, so of
    2d + 1 parts at least d + 1 are equal. The d + 1 rarest parts of each set then include one that both have.
    """

    def __init__(self, percent: int, largest: int = 1 << 40):
        self.percent, bounds = percent, [1]
        while bounds[-1] < largest:
            bounds.append(max(bounds[-1] + 1, int(bounds[-1] * CLASS_RATIO)))
        self.bounds = np.array(bounds, dtype=np.int64)
        self.differences = 2 * (self.bounds[1:] - 1) * (100 - percent) // (100 + percent)

    def signatures(self, owner: np.ndarray, value: np.ndarray, docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Signatures of all parts, how many each cut has, and the document of each cut, for sets as ``shingle_sets`` gives them."""
        size = np.bincount(owner, minlength=docs)
        low = np.searchsorted(self.bounds, size, side="right") - 1
        high = np.searchsorted(self.bounds, size * 100 // self.percent, side="right") - 1
        signs, sizes, whose = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for step in range(int((high - low).max(initial=0)) + 1):
            own = np.flatnonzero((size > 0) & (low + step <= high))
            parts = np.zeros(docs, dtype=np.int64)
            parts[own] = 2 * self.differences[(low + step)[own]] + 1
            first = np.cumsum(parts) - parts
            chosen = parts[owner] > 0
            mine, grams = owner[chosen], value[chosen]
            part = ((grams >> np.uint64(32)) * parts[mine].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            total = np.zeros(parts.sum(), dtype=np.uint64)
            np.add.at(total, first[mine] + part, mix(grams))
            number = np.arange(len(total)) - np.repeat(first, parts)
            signs.append(mix(total + mix((np.repeat(low + step, parts) * (1 << 40) + number).astype(np.uint64))))
            sizes.append(parts[own])
            whose.append(own)
        return np.concatenate(signs), np.concatenate(sizes), np.concatenate(whose)


def _rare_parts(signs: np.ndarray, kept: np.ndarray, sizes: np.ndarray, whose: np.ndarray, docs: int) -> pa.Array:
    """For each document, its cuts that may have a partner: parts that may occur again, and how many of the rarest of them count.

    A part that occurs nowhere else is among the rarest. A cut with more of these than similar sets have differences has no partner.
    """
    cut = np.repeat(np.arange(len(sizes)), sizes)
    found = np.bincount(cut[kept], minlength=len(sizes))
    room = sizes // 2 + 1 - (sizes - found)
    order = np.argsort(whose, kind="stable")
    order = order[room[order] > 0]
    place = np.full(len(sizes), -1)
    place[order] = np.arange(len(order))
    at = np.flatnonzero(kept & (place[cut] >= 0))
    at = at[np.argsort(place[cut[at]], kind="stable")]
    cuts = pa.StructArray.from_arrays([pa.array(room[order].astype(np.int32)), _lists(place[cut[at]], signs[at], len(order))], ["room", "signs"])
    ends = np.concatenate([[0], np.cumsum(np.bincount(whose[order], minlength=docs))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), cuts)


def _lists(owner: np.ndarray, values: np.ndarray, docs: int) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=docs))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.view(np.int64)))


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with both sets, and whether they are similar enough."""
    left, right = (sets.select(F.col("doc_id").alias(x), F.col("grams").alias(f"grams_{x}")) for x in "ab")
    both = pairs.join(left, "a").join(right, "b").withColumn("common", F.size(F.array_intersect("grams_a", "grams_b")))
    union = F.size("grams_a") + F.size("grams_b") - F.col("common")
    return both.withColumn("near", 100 * F.col("common") >= percent * union)


def _without_copies(texts: DataFrame) -> DataFrame:
    """Each text once, so that exact copies don't make all parts of a text look shared."""
    print_ = [F.xxhash64("text").alias("p"), F.xxhash64("text", F.lit(1)).alias("q")]
    prints = written(texts.filter("doc_id is not null").select("doc_id", *print_), "text-prints")
    firsts = prints.groupBy("p", "q").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = prints.join(written(firsts, "copied-texts"), ["p", "q"]).filter("doc_id <> first").select("doc_id", "p", "q")
    return texts.withColumns({"p": print_[0], "q": print_[1]}).join(narrow(later, "later-copies"), ["doc_id", "p", "q"], "left_anti").select("doc_id", "text")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80, filter_bits: int = 1 << 31) -> DataFrame:
    """For every document: ``doc_id``, ``n_shingles`` and ``component_id``, the least ``doc_id`` reachable by links.

    Documents are linked if the Jaccard similarity of their n-gram sets is at least ``percent`` / 100.
    ``filter_bits``: the greatest size of each Bloom filter, 256 MB by default and a power of two.
    """
    parts = Parts(percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def keys_of(batch):
        for _, _, part in pieces(batch.column(1)):
            yield parts.signatures(*shingle_sets(part, n), len(part))[0]

    length = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = min(max(1 << int(length).bit_length(), SLICE_BITS), filter_bits)
    again = seen_again(_without_copies(texts), keys_of, bits, 1)

    def sign(batches):
        for batch in batches:
            for low, high, part in pieces(batch.column(1)):
                owner, grams = shingle_sets(part, n)
                signs, cut_sizes, whose = parts.signatures(owner, grams, len(part))
                cuts = _rare_parts(signs, maybe_repeated(again.value, signs, bits, 1), cut_sizes, whose, len(part))
                prints = np.zeros((2, len(part)), dtype=np.uint64)
                np.add.at(prints[0], owner, mix(grams))
                np.add.at(prints[1], owner, mix(grams ^ np.uint64(0x5851F42D4C957F2D)))
                sizes = np.bincount(owner, minlength=len(part)).astype(np.int64)
                values = [batch.column(0).slice(low, high - low), pa.array(sizes), *(pa.array(x.view(np.int64)) for x in prints)]
                yield pa.RecordBatch.from_arrays([*values, cuts], ["doc_id", "n_shingles", "print1", "print2", "cuts"])

    signed = texts.mapInArrow(sign, "doc_id long, n_shingles long, print1 long, print2 long, cuts array<struct<room:int,signs:array<long>>>")
    signed = written(signed, "signed-sets")
    prints = ["n_shingles", "print1", "print2"]
    usable = signed.filter("n_shingles > 0 and doc_id is not null")
    firsts = written(usable.groupBy(*prints).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "distinct-sets")

    distinct = usable.join(firsts.select(*prints, F.col("first").alias("doc_id")), ["doc_id", *prints], "left_semi")
    each = distinct.select("doc_id", F.posexplode("cuts").alias("cut", "parts")).select("doc_id", "cut", "parts.room", F.size("parts.signs").alias("parts"), F.explode("parts.signs").alias("sign"))
    shared = each.groupBy("sign").agg(F.count("*").alias("n")).filter("n > 1")
    found = each.join(written(shared, "shared-parts"), "sign")
    hits = written(_rarest(found, ["doc_id", "cut"], "sign", "parts").select("doc_id", "sign", "n"), "part-hits")
    known = hits.join(hits.groupBy("doc_id").agg(F.sum("n").alias("weight")), "doc_id")
    centers = known.groupBy("sign").agg(F.max_by("doc_id", F.struct("weight", -F.col("doc_id"))).alias("center"))
    stars = hits.join(centers, "sign").filter("doc_id <> center").select(F.col("doc_id").alias("a"), F.col("center").alias("b"))
    stars = written(stars.distinct(), "star-pairs")

    def grams_of(column: pa.Array) -> pa.Array:
        made = [_lists(*shingle_sets(part, n), len(part)) for _, _, part in pieces(column)]
        return pa.concat_arrays(made) if made else pa.array([], pa.list_(pa.int64()))

    wanted = texts.join(narrow(hits.select("doc_id"), "compared-documents"), "doc_id", "left_semi")
    sets = written(wanted.select("doc_id", F.arrow_udf(grams_of, "array<long>")("text").alias("grams")), "compared-sets")
    stars = _compared(stars, sets, percent).select(
        "a", "b", "near", F.size("grams_a").alias("size_a"), F.size("grams_b").alias("size_b"),
        F.array_except("grams_a", "grams_b").alias("added"), F.array_except("grams_b", "grams_a").alias("lost"),
    )
    stars = written(stars, "stars")
    links = stars.filter("near").select("a", "b")
    links = links.unionByName(_links_beside_centers(stars, connected_components(links), sets, percent))

    owned = signed.alias("s").join(firsts.alias("f"), [F.col(f"s.{c}") == F.col(f"f.{c}") for c in prints], "left")
    owned = written(owned.select("s.doc_id", "s.n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("first")).alias("first")), "documents-of-sets")
    several = owned.groupBy("doc_id").agg(F.min("first").alias("b"), F.max("first").alias("top")).filter("b < top")
    groups = connected_components(links.unionByName(owned.join(several, "doc_id").select(F.col("first").alias("a"), "b")))
    found = owned.join(groups, F.col("first") == F.col("id"), "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id"))


def _rarest(rows: DataFrame, of: list[str], key: str, total: str) -> DataFrame:
    """The ``room`` rarest keys of each ``of``, by their count ``n``. Of its ``total`` keys, those without a row are the rarest."""
    own = Window.partitionBy(*of)
    rank = F.row_number().over(own.orderBy("n", key)) + F.col(total) - F.count("*").over(own)
    return rows.withColumn("rank", rank).filter("rank <= room").drop("rank")


def _links_beside_centers(stars: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Similar pairs (a, b) with a common center to which at least one of them isn't similar.

    Let x differ from the center by d n-grams, and be its excess d - |x| * (100 - p) / (100 + p). Two members are similar if
    they share half the sum of their excesses of these differences. So the one with the smaller excess shares at least its own,
    and all but that many of its differences, and one more, include one that both have. The rarest in the group are asked for.
    """
    one, other = 100 + percent, 100 - percent
    d = F.size("added") + F.size("lost")
    own = stars.join(groups, F.col("a") == F.col("id"), "left").withColumn("group", F.coalesce("component", "a"))
    own = own.withColumn("d", d).withColumn("excess", F.col("d") * one - F.col("size_a") * other)
    least = F.ceil((F.col("excess") + F.greatest("excess", F.col("size_b") * other)) / (2 * one))
    matrix = own.select("a", F.col("b").alias("center"), "group", "near", "excess", "d", (F.col("d") - least + 1).alias("room"), F.explode(F.concat("added", "lost")).alias("gram"))
    matrix, key = written(matrix, "gram-groups"), ["center", "gram"]
    mixed = matrix.groupBy(*key).agg(F.count("*").alias("n"), F.min("group").alias("low"), F.max("group").alias("high"), F.min("near").alias("close"))
    opened = written(matrix.join(mixed.filter("low < high and not close").select(*key, "n"), key), "opened-groups")
    asks = _rarest(opened, ["a", "center"], "gram", "d").select(*key, F.col("a").alias("x"), F.col("group").alias("own"), F.col("excess").alias("least"))
    others = opened.filter("not near").select(*key, F.col("a").alias("y"), "group", "excess")
    pairs = asks.join(others, key).filter("own <> group and least <= excess")
    pairs = written(pairs.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "opened-pairs")
    return _compared(pairs, sets, percent).filter("near").select("a", "b")


def one_of_each_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that are similar to another one: the least ``doc_id`` of each group stays, once, with the first of its texts.

    Rows without a ``doc_id`` all stay.
    """
    groups = written(similar_groups(docs, n, percent).filter("doc_id is not null").select("doc_id", "component_id"), "similar-groups")
    rows = docs.join(narrow(groups.filter("doc_id <> component_id").select("doc_id"), "similar-documents"), "doc_id", "left_anti")
    repeated = narrow(groups.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").select("doc_id"), "repeated-documents")
    order = Window.partitionBy("doc_id").orderBy("text", F.to_json(F.struct(*docs.columns)))
    again = rows.join(repeated, "doc_id", "left_semi").withColumn("_place", F.row_number().over(order)).filter("_place = 1").drop("_place")
    return rows.join(repeated, "doc_id", "left_anti").unionByName(again).select(docs.columns)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return similar_groups(spark.read.parquet(f"{root}/documents.parquet"), n=3, percent=90)
