"""Score texts with a two-word language model whose counts lie in a log-frequency Bloom filter.

A count is rounded to a level, and the filter holds its n-gram once for each level up to that one. The
level of an n-gram is found again by probing for higher and higher levels until one is missing.

N-grams are dealt out by their hash. Each is sent once, with its count in a piece of text, to the task that
owns its part of the filter. This task adds up the counts and fills the part, whose size follows from the
levels in it, so that a missing one is taken for present with a probability of ``FALSE_RATE`` at most, whatever
the corpus. Filters of up to ``filter_bits`` are broadcast. Parts of a larger one stay in tasks, which look up what
the texts ask of them. Both ways read the same bits and give the same scores.

A word's probability mixes what follows the word before it with how frequent it is at all. The share
of the latter falls with the count of the word before (Dirichlet smoothing), so that known and unknown
words together never exceed a probability of 1, but for false finds in the filter.

For comparison, ``base_score`` uses exact counts of single words. The most frequent words, ``head`` at most, are
broadcast with their counts. Occurrences of all others are joined with theirs.

Null text is an empty text, which has only the end token. Repeated rows are scored, and learned
from, each time. An empty table gives an empty result, and further columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import written
from courtside.llm.words import Texts, mix, pieces

END = np.uint64(0x5D1E0F4C3B2A6978)
PROBES, FALSE_RATE = 5, 0.01
#: A word seen n times before another weighs as much as PRIOR * n ** GROWTH draws from the frequencies of all words.
PRIOR, GROWTH = 3.0, 0.7
WORD, KIND = np.uint64(0x1F83D9AB), np.uint64(1)
_PROBE = [np.uint64(pow(0x9E3779B97F4A7C15, p + 1, 2**64)) for p in range(PROBES)]

_lows = [1]
while _lows[-1] < 1 << 50:
    _lows.append(max(_lows[-1] + 1, _lows[-1] * 6 // 5))
#: The least and the greatest count of each level; level 0 is none.
LEAST = np.array([0, *_lows[:-1]], dtype=np.int64)
MOST = np.array([0, *_lows[1:]], dtype=np.int64) - np.minimum(np.arange(len(_lows)), 1)
#: The count that stands for all of a level.
VALUES = (LEAST + MOST) / 2


def tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with the end token after each document, and how many each document has."""
    return np.insert(texts.hashes(), texts.first[1:], END), texts.counts() + 1


def word_keys(words: np.ndarray) -> np.ndarray:
    """Even keys of single words."""
    return mix(words ^ WORD) & ~KIND


def pair_keys(words: np.ndarray) -> np.ndarray:
    """Odd keys of each token with the one before it; a text starts after an end token."""
    before = np.concatenate([[END], words[:-1]]).astype(np.uint64)
    return mix(before * np.uint64(0xD6E8FEB86659FD93) + words) | KIND


def _scaled(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Spread hashes evenly over 0 to size - 1, in their order."""
    return (hashes >> np.uint64(32)) * np.asarray(size, dtype=np.uint64) >> np.uint64(32)


def _at_level(keys: np.ndarray, level: np.ndarray) -> np.ndarray:
    return mix(keys + level.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))


def _dealt(keys: np.ndarray, parts: int) -> tuple[np.ndarray, list[slice]]:
    """The parts that own some ordered keys, and where the keys of each lie."""
    owners, first = np.unique(_scaled(keys, parts), return_index=True)
    return owners.astype(np.int64), [slice(a, b) for a, b in zip(first, [*first[1:], len(keys)])]


def bits_needed(stored: int) -> int:
    """The least size of a filter for so many levels that keeps to FALSE_RATE, in whole bytes."""
    return max(64, -(-math.ceil(-PROBES * stored / math.log1p(-(FALSE_RATE ** (1 / PROBES)))) // 8) * 8)


def filled(keys: np.ndarray, level: np.ndarray) -> bytes:
    """The bytes of one part."""
    marks = np.zeros(bits_needed(int(level.sum())), dtype=bool)
    for k in range(1, int(level.max(initial=0)) + 1):
        keys, level = keys[level >= k], level[level >= k]
        mixed = _at_level(keys, np.full(len(keys), k))
        for probe in _PROBE:
            marks[_scaled(mixed * probe, len(marks))] = True
    return np.packbits(marks, bitorder="little").tobytes()


class Model:
    """Probabilities of tokens from parts of the filter: their sizes in bytes, and all their bytes."""

    def __init__(self, sizes: list[int], data: bytes | pa.Buffer, total: float = 1.0):
        self.sizes = np.array(sizes, dtype=np.uint64) * np.uint64(8)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bits, self.total = np.frombuffer(data, dtype=np.uint8), total

    def holds(self, keys: np.ndarray, level: np.ndarray) -> np.ndarray:
        """Whether each key reaches a level."""
        part = _scaled(keys, len(self.sizes)).astype(np.int64)
        starts, sizes, left = self.starts[part], self.sizes[part], np.arange(len(keys))
        mixed = _at_level(keys, level)
        for probe in _PROBE:
            at = (starts[left] + _scaled(mixed[left] * probe, sizes[left])).astype(np.int64)
            left = left[self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1]
        found = np.zeros(len(keys), dtype=bool)
        found[left] = True
        return found

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key: probe in steps that double until a level is missing, then halve the last step."""
        level, step = np.zeros(len(keys), dtype=np.int64), np.ones(len(keys), dtype=np.int64)
        left, width = np.arange(len(keys)), 1
        while len(left):
            step[left] = width
            left = left[self.holds(keys[left], level[left] + width)]
            level[left] += width
            width *= 2
        while width > 1:
            width //= 2
            left = np.flatnonzero(step > width)
            level[left[self.holds(keys[left], level[left] + width)]] += width
        return np.minimum(level, len(LEAST) - 1)

    def log10(self, words: np.ndarray) -> np.ndarray:
        single, back = np.unique(np.concatenate([[END], words]).astype(np.uint64), return_inverse=True)
        word = self.levels(word_keys(single))[back]
        pairs, again = np.unique(pair_keys(words), return_inverse=True)
        pair, before = LEAST[self.levels(pairs)[again]], MOST[word[:-1]]
        alone = (VALUES[word[1:]] + 0.1) / self.total
        prior = PRIOR * np.maximum(before, 1) ** GROWTH
        return np.log10(np.where(before > 0, np.minimum((pair + prior * alone) / (before + prior), 1.0), alone))


class Answers(Model):
    """Probabilities of tokens from levels that were looked up for ``asked`` keys, in order."""

    def __init__(self, asked: np.ndarray, found: np.ndarray, total: float):
        self.asked, self.found, self.total = asked, found, total

    def levels(self, keys: np.ndarray) -> np.ndarray:
        return self.found[np.searchsorted(self.asked, keys)].astype(np.int64)


def _asked(words: np.ndarray) -> np.ndarray:
    """All keys that the probabilities of these tokens need, in order."""
    return np.unique(np.concatenate([word_keys(np.append(words, END)), pair_keys(words)]))


def _added(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, in order, with the sums of their counts."""
    keys, n = (np.concatenate(x) for x in zip(*held))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(n[order], first, dtype=np.int64)


def count_ngrams(texts: DataFrame, parts: int) -> DataFrame:
    """One row for each filled ``part`` of the filter with its ``bits``, and one for each word: ``gram``, ``n``, ``level``."""

    def count(batches):
        for batch in batches:
            for _, _, piece in pieces(batch.column(0)):
                words, _ = tokens(piece)
                keys, n = np.unique(np.concatenate([word_keys(words), pair_keys(words)]), return_counts=True)
                owners, where = _dealt(keys, parts)
                packed = [pa.array([x[w].tobytes() for w in where], pa.binary()) for x in (keys, n.astype(np.uint32))]
                yield pa.RecordBatch.from_arrays([pa.array(owners), *packed], ["part", "keys", "n"])

    def finished(part, held):
        keys, n = _added(held)
        level = np.searchsorted(LEAST, n, side="right") - 1
        yield pa.RecordBatch.from_pylist([{"part": part, "bits": filled(keys, level), "gram": None, "n": None, "level": None}], schema)
        word = keys & KIND == 0
        columns = [pa.nulls(word.sum(), pa.int64()), pa.nulls(word.sum(), pa.binary()), *(pa.array(x[word]) for x in (keys.view(np.int64), n, level))]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)

    def add(batches):
        # All rows of a part come one after the other, so a task holds one part at a time.
        part, held, loose = None, [], 0
        for batch in batches:
            for k, keys, n in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if k != part and held:
                    yield from finished(part, held)
                    held, loose = [], 0
                part = k
                held.append((np.frombuffer(keys.as_buffer(), dtype=np.uint64), np.frombuffer(n.as_buffer(), dtype=np.uint32)))
                loose += len(held[-1][0])
                if loose > max(1 << 20, len(held[0][0])):
                    held, loose = [_added(held)], 0
        if held:
            yield from finished(part, held)

    schema = pa.schema([("part", pa.int64()), ("bits", pa.binary()), ("gram", pa.int64()), ("n", pa.int64()), ("level", pa.int64())])
    sent = texts.select("text").mapInArrow(count, "part long, keys binary, n binary")
    return sent.repartition("part").sortWithinPartitions("part").mapInArrow(add, "part long, bits binary, gram long, n long, level long")


def all_parts(counts: DataFrame, parts: int) -> tuple[list[int], bytes]:
    """The whole filter, fetched part by part: the size of each and all bytes, which workers load without a copy."""
    found = [bytes(8)] * parts
    for part, bits in counts.filter("part is not null").select("part", "bits").toLocalIterator():
        found[part] = bytes(bits)
    return [len(x) for x in found], b"".join(found)


def answered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The levels of the keys that pieces of text ask of each ``part``, whose own row with its bits comes first and has no ``piece``."""
    part, model = None, None
    for batch in batches:
        owners, asking = batch.column(0).to_numpy(), batch.column(1).to_pylist()
        data = [x.as_buffer() for x in batch.column(2)]
        # A part asks for few keys of each piece of text, so those of many pieces are looked up together.
        load = np.cumsum([0 if piece is None else x.size for piece, x in zip(asking, data)]) >> 21
        cuts = np.flatnonzero((np.diff(owners) != 0) | (np.diff(load) != 0)) + 1
        levels = []
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(owners)]):
            if low < high and asking[low] is None:
                part, model = owners[low], Model([data[low].size], data[low])
                levels.append(b"")
                low += 1
            if low < high:
                keys = np.frombuffer(b"".join(data[low:high]), dtype=np.uint64)
                found = (model.levels(keys) if owners[low] == part else np.zeros(len(keys))).astype(np.uint8).tobytes()
                ends = np.cumsum([x.size // 8 for x in data[low:high]]).tolist()
                levels += [found[i:j] for i, j in zip([0, *ends], ends)]
        answers = pa.RecordBatch.from_arrays([batch.column(1), batch.column(0), pa.array(levels, pa.binary())], ["piece", "part", "data"])
        yield answers.filter(batch.column(1).is_valid())


def split_scores(docs: DataFrame, counts: DataFrame, parts: int, total: float) -> DataFrame:
    """``row`` and ``score`` by a filter none of whose parts leaves its task."""

    def hashed(batches):
        for batch in batches:
            for low, high, part in pieces(batch.column(1)):
                own, sizes = tokens(part)
                rows = batch.column(0).slice(low, high - low)
                yield pa.RecordBatch.from_pylist([{"piece": rows[0].as_py(), "rows": rows.to_pylist(), "sizes": sizes.tolist(), "data": own.tobytes()}])

    def ask(batches):
        for batch in batches:
            for piece, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys = _asked(np.frombuffer(data.as_buffer(), dtype=np.uint64))
                owners, where = _dealt(keys, parts)
                cut = pa.array([keys[w].tobytes() for w in where], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(owners), pa.array([piece] * len(owners), pa.string()), cut], ["part", "piece", "data"])

    def score(batches):
        def scores(text, found):
            own = np.frombuffer(text["data"], dtype=np.uint64)
            model = Answers(_asked(own), np.frombuffer(b"".join(found), dtype=np.uint8), total)
            return pa.RecordBatch.from_arrays([pa.array(text["rows"]), pa.array(_sums(model.log10(own), text["sizes"]))], ["row", "score"])

        text, found = None, []
        for batch in batches:
            for k, (owner, data) in enumerate(zip(batch["part"].to_pylist(), batch["data"])):
                if owner >= 0:
                    found.append(data.as_py())
                    continue
                if text:
                    yield scores(text, found)
                text, found = batch.slice(k, 1).to_pylist()[0], []
        if text:
            yield scores(text, found)

    texts = written(docs.select("row", "text").mapInArrow(hashed, "piece string, rows array<string>, sizes array<long>, data binary"), "hashed-texts")
    bits = counts.filter("part is not null").select("part", F.lit(None).cast("string").alias("piece"), F.col("bits").alias("data"))
    both = bits.unionByName(texts.select("piece", "data").mapInArrow(ask, "part long, piece string, data binary"))
    answers = both.repartition("part").sortWithinPartitions("part", F.col("piece").asc_nulls_first()).mapInArrow(answered, "piece string, part long, data binary")
    back = texts.withColumn("part", F.lit(-1).cast("long")).unionByName(answers, allowMissingColumns=True)
    return back.repartition("piece").sortWithinPartitions("piece", "part").mapInArrow(score, "row string, score double")


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the values of each document's tokens."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.concatenate([[0], np.cumsum(sizes)])])


def score_texts(docs: DataFrame, learn: Column, filter_bits: int = 1 << 30, head: int = 1 << 19, part_bytes: int = 1 << 23) -> DataFrame:
    """``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    ``learn``: which rows to learn from. ``filter_bits``: the largest filter to broadcast, 128 MB by default.
    ``part_bytes``: how much text goes into one part of the filter. A task needs about ten times as much memory;
    more makes sense for very large corpora, where every piece of text sends a row to every part.
    """
    docs = docs.select("doc_id", "text", F.coalesce(~learn, F.lit(True)).alias("held_out"), F.expr("uuid()").alias("row"))
    known_texts = docs.filter(~F.col("held_out"))
    parts = 1 + (known_texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes
    counts = written(count_ngrams(known_texts, parts), "ngram-counts")
    words = counts.filter("part is null")
    levels = words.groupBy("level").agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    distinct, total = (sum(r[c] for r in levels) for c in ("words", "n"))
    smooth = float(sum(r["words"] * VALUES[r["level"]] for r in levels)) + 0.1 * (distinct + 1)
    least, room = len(LEAST), head
    for row in sorted(levels, key=lambda r: -r["level"]):
        room -= row["words"]
        if room < 0:
            break
        least = row["level"]
    top = words.filter(F.col("level") >= least).select("gram", "n").sort("gram").toArrow()
    context = docs.sparkSession.sparkContext
    known = context.broadcast(tuple(x.to_numpy() for x in top.columns))
    size = total + 0.1 * (distinct + 1)
    split = 8 * (counts.agg(F.sum(F.octet_length("bits"))).first()[0] or 0) > filter_bits
    if split:
        docs = written(docs, "numbered-texts")
    whole = None if split else context.broadcast(all_parts(counts, parts))
    names = ["doc_id", "held_out", "row", "n_tokens", "n_known", "base_score", "score", "rest"]

    def score(batches):
        model, (grams, n) = None if split else Model(*whole.value, smooth), known.value
        for batch in batches:
            for low, high, part in pieces(batch.column(1)):
                own, sizes = tokens(part)
                keys = word_keys(own).view(np.int64)
                at = np.minimum(np.searchsorted(grams, keys), max(len(grams) - 1, 0))
                found = grams[at] == keys if len(grams) else np.zeros(len(own), dtype=bool)
                base = np.zeros(len(own))
                base[found] = np.log10((n[at[found]] + 0.1) / size)
                rest = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(_sums(~found, sizes))]).astype(np.int32)), pa.array(keys[~found]))
                scores = _sums(model.log10(own), sizes) if model else np.zeros(len(sizes))
                values = [pa.array(x) for x in (sizes, _sums(found.astype(np.int64), sizes), _sums(base, sizes), scores)]
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(low, high - low) for k in (0, 2, 3)), *values, rest], names)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.mapInArrow(score, f"doc_id {id_type}, held_out boolean, row string, n_tokens long, n_known long, base_score double, score double, rest array<long>")
    scored = written(scored, "scores")
    others = scored.select("row", F.explode("rest").alias("gram")).join(words.select("gram", "n"), "gram", "left")
    seldom = F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.1) / size))
    others = others.groupBy("row").agg(F.count("n").alias("more"), seldom.alias("further"))
    if split:
        scored = scored.drop("score").join(split_scores(docs, counts, parts, smooth), "row")
    joined = scored.join(others, "row", "left")
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("further", F.lit(0.0))).alias("base_score"),
        "score",
    )


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents by a model that learns from nine tenths of them."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"), remainder != 0)
