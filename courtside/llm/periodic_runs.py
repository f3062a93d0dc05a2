"""Find stretches of text that repeat with a short period, and reduce them to their first period.

A run is a stretch of consecutive words in which words one period apart are identical, that no neighbouring
word extends, and that is long enough and holds its smallest period often enough. Word repetition of this
kind comes from broken exports, templates and text generators, and teaches a language model to loop.

The suffixes of a text (its words from each position on) are sorted, so that suffixes with the same beginning
lie together. Then classes of positions whose suffixes share their first words are united as in Kruskal's
algorithm, by decreasing length of what they share (LCP), with union-find over ordered sets of positions.
When two positions become neighbours in such a set, and their distance is at most the LCP, the words between them
repeat: they seed a run whose period is the distance. Each run has one such pair that can't be moved to the left, which gives its
start and its whole length. Texts without any passage of the least possible LCP that occurs twice are left out of the sorting.

Words are runs of anything but ASCII white space and are compared exactly. Null, empty and blank texts have
no runs and collapse to an empty text. Repeated rows are treated alike, an empty table gives an empty
result, and other columns stay as they are. A text is handled in one piece and takes about 100 times its size in memory.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from courtside.llm.words import Texts, mix, pieces

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])
FOUND = StructType([StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])
#: Primes and bases of the two hashes that compare stretches of words.
MODULI = (2147483647, 1091803019), (2147483629, 1597334677)


def least_shared(min_length: int, exponent: int) -> int:
    """The fewest words that the suffixes at the start of a run and one period later can share."""
    return min(max(min_length, exponent * period) - period for period in range(1, min_length + 1))


class Stretches:
    """Equality of any two stretches of words, by polynomial hashes of all beginnings of a list of words."""

    def __init__(self, words: np.ndarray):
        self.tables = []
        for prime, base in MODULI:
            powers = np.ones(1, dtype=np.uint64)
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), prime)) % np.uint64(prime)])
            terms = words % np.uint64(prime) * powers[: len(words)] % np.uint64(prime)
            self.tables.append((np.uint64(prime), powers, np.concatenate([[0], np.cumsum(terms)]).astype(np.uint64) % np.uint64(prime)))

    def equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from a and from b are the same, where a < b."""
        same = np.ones(len(a), dtype=bool)
        for prime, powers, sums in self.tables:
            one, other = (sums[x + size] + prime - sums[x] for x in (a, b))
            same &= one % prime * powers[b - a] % prime == other % prime
        return same


def shared_words(words: np.ndarray, ends: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many first words the suffixes at a and b share, in texts that end at ``ends``."""
    a, b = np.minimum(a, b), np.maximum(a, b)
    stretches, most = Stretches(words), ends[b] - b
    shared = np.zeros(len(a), dtype=np.int64)
    step = 1 << int(most.max(initial=0)).bit_length()
    while step:
        fits = np.flatnonzero(shared + step <= most)
        good = fits[stretches.equal(a[fits] + shared[fits], b[fits] + shared[fits], np.full(len(fits), step))]
        shared[good] += step
        step >>= 1
    return shared


def suffix_order(words: np.ndarray, owner: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions by text, then by the words from there on, in an order of words that is the same everywhere."""
    by_word = np.unique(words, return_inverse=True)[1]
    rank = np.unique(owner * len(words) + by_word, return_inverse=True)[1]
    at, size = np.arange(len(words)), 1
    while len(words) and rank.max() < len(words) - 1:
        later = at + size
        after = np.where(later < ends, rank[np.minimum(later, len(words) - 1)] + 1, 0)
        rank = np.unique(rank * (len(words) + 1) + after, return_inverse=True)[1]
        size *= 2
    return np.argsort(rank)


def seeds(order: np.ndarray, shared: np.ndarray):
    """Pairs of positions that become neighbours in a class, with what their suffixes share.

    ``shared[k]``: what the suffixes at ``order[k]`` and ``order[k + 1]`` share; pairs with 0 are never united.
    """
    edges = np.flatnonzero(shared)
    edges = edges[np.argsort(-shared[edges], kind="stable")]
    parent = list(range(len(order)))
    members = [[k] for k in order.tolist()]
    for k, common in zip(edges.tolist(), shared[edges].tolist()):
        a, b = k, k + 1
        while parent[a] != a:
            parent[a] = a = parent[parent[a]]
        while parent[b] != b:
            parent[b] = b = parent[parent[b]]
        if len(members[a]) < len(members[b]):
            a, b = b, a
        parent[b], large, small = a, members[a], members[b]
        members[b] = None
        places = [bisect_left(large, position) for position in small]
        for j in range(len(small) - 1, -1, -1):
            place, position = places[j], small[j]
            if place < len(large) and (j + 1 == len(small) or places[j + 1] != place):
                yield position, large[place], common
            if place and (j == 0 or places[j - 1] != place):
                yield large[place - 1], position, common
        if len(small) * 8 < len(large):
            for place, position in zip(reversed(places), reversed(small)):
                large.insert(place, position)
        else:
            large += small
            large.sort()


def runs_of(texts: Texts, min_length: int, exponent: int) -> np.ndarray:
    """Rows of start (first word in the piece), length and period of every run, by start, then period."""
    words, owner, least = texts.hashes(), texts.owners(), least_shared(min_length, exponent)
    ends = texts.first[1:][owner]
    window, count = words.copy(), 1
    while count < least:  # hashes of the next `least` words, doubled up to that
        step = min(count, least - count)
        window[: len(words) - step] = mix(window[: len(words) - step] * np.uint64(0xD6E8FEB86659FD93) + window[step:])
        count += step
    at = np.flatnonzero(np.arange(len(words)) + least <= ends)
    _, back, times = np.unique(mix(window[at] + owner[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    busy = np.zeros(len(texts), dtype=bool)
    busy[owner[at[times[back] > 1]]] = True
    kept = np.flatnonzero(busy[owner])
    if not len(kept):
        return np.zeros((0, 3), dtype=np.int64)
    own, whose = words[kept], owner[kept]
    own_ends = np.searchsorted(whose, whose, side="right")
    order = suffix_order(own, whose, own_ends)
    shared = np.zeros(len(order), dtype=np.int64)
    near = np.flatnonzero(whose[order[:-1]] == whose[order[1:]])
    shared[near] = shared_words(own, own_ends, order[near], order[near + 1])
    shared[shared < least] = 0
    found = []
    for low, high, common in seeds(order, shared):
        period = high - low
        if common + period >= max(min_length, exponent * period):
            found.append((low, common + period, period))
    runs = np.array(found, dtype=np.int64).reshape(-1, 3)
    low, high = runs[:, 0], runs[:, 0] + runs[:, 2]
    runs = runs[(low == 0) | (whose[low - 1] != whose[low]) | (own[low - 1] != own[high - 1])]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    runs[:, 0] = kept[runs[:, 0]]
    return runs


def _collapsed(texts: Texts, runs: np.ndarray) -> pa.Array:
    """Every text without the words after the first period of a run, joined by single spaces."""
    drops = np.zeros(len(texts.starts) + 1, dtype=np.int64)
    np.add.at(drops, runs[:, 0] + runs[:, 2], 1)
    np.add.at(drops, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(drops[:-1]) == 0)
    owner = texts.owners()[kept]
    follows = np.concatenate([owner[1:] == owner[:-1], np.zeros(min(len(owner), 1), dtype=bool)])
    starts, ends = texts.starts[kept], texts.ends[kept]
    data = texts.data.copy()
    data[ends[follows]] = 32
    marks = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(marks, starts, 1)
    np.add.at(marks, ends + follows, -1)
    used = np.cumsum(marks[:-1]) > 0
    offsets = np.concatenate([[0], np.cumsum(used)])[texts.offsets]
    made = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[used]))
    return made.cast(pa.string())


def with_runs(docs: DataFrame, min_length: int = 24, exponent: int = 3, text: str = "text", found: str = "found") -> DataFrame:
    """The rows with a struct column ``found``: their ``runs`` (start, length, period) and the ``collapsed`` text.

    A run has at least ``min_length`` words and ``exponent`` (2 or more) times its period. Starts are word numbers from 0,
    and runs are in order of start, then period. Of each run the collapsed text keeps the first period.
    """

    def find(column: pa.Array) -> pa.Array:
        made = []
        for _, _, part in pieces(column, lower=False):
            runs = runs_of(part, min_length, exponent)
            whose = np.searchsorted(part.first, runs[:, 0], side="right") - 1
            ends = np.concatenate([[0], np.cumsum(np.bincount(whose, minlength=len(part)))]).astype(np.int32)
            places = runs - np.outer(part.first[whose], [1, 0, 0])
            rows = pa.StructArray.from_arrays([pa.array(x) for x in places.T], RUN.names)
            made.append(pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), rows), _collapsed(part, runs)], FOUND.names))
        return pa.concat_arrays(made) if made else pa.array([], pa.struct([("runs", pa.list_(pa.struct([(n, pa.int64()) for n in RUN.names]))), ("collapsed", pa.string())]))

    return docs.withColumn(found, F.arrow_udf(find, FOUND)(F.col(text)))


def run_digests(docs: DataFrame) -> DataFrame:
    """For every row: ``doc_id``, how many runs its text has, the most repetitive one, and digests of all runs and of the collapsed text.

    The most repetitive run has the greatest length for its period; of equal ones, the first with the smallest period counts.
    """
    rows = with_runs(docs.select("doc_id", "text")).select("doc_id", "found.*")
    best = "aggregate(runs, get(runs, 0), (a, b) -> if(b.length * a.period > a.length * b.period, b, a))"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    rows = rows.select("*", F.expr(best).alias("best"), F.expr(lines).alias("lines"))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
