"""Tell the language of texts with a small convolutional network over bytes.

Filters of two, three and four bytes slide over windows of fixed length. The strongest response of each in a window
goes through a softmax layer, and a text's result is the mean over all its windows, weighted by length.
The network is trained in numpy on a bounded sample of labelled texts, and broadcast.

Texts that are null or have no letter are ``und`` with score 0. Rows with a null language are never learned from.
If there is nothing to learn from, all texts are ``und``. Repeated rows each get the same result. An empty
table gives an empty result, and further columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.words import Texts, pieces

LENGTH, WIDTHS, FILTERS = 64, (2, 3, 4), 10


def text_windows(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all windows (zero after the end of a text), their document, and how much of each is text."""
    sizes = np.diff(texts.offsets)
    count = -(-sizes // LENGTH)
    owner = np.repeat(np.arange(len(sizes)), count)
    begin = texts.offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * LENGTH
    filled = np.minimum(texts.offsets[owner + 1] - begin, LENGTH)
    data = np.concatenate([texts.data, np.zeros(LENGTH, np.uint8)])
    windows = data[begin[:, None] + np.arange(LENGTH)]
    short = np.flatnonzero(filled < LENGTH)
    windows[short] *= np.arange(LENGTH) < filled[short, None]
    return windows, owner, filled


class ByteNetwork:
    """``filters[k, byte]`` is what a byte in place k of a filter adds to the response of each."""

    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.within = np.repeat(np.array(WIDTHS), FILTERS)[None, :] > np.arange(max(WIDTHS))[:, None]
        self.filters = (rng.normal(0, 0.1, (max(WIDTHS), 256, len(WIDTHS) * FILTERS)) * self.within[:, None]).astype(np.float32)
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def prepare(self) -> None:
        """Add up the filters for every two bytes, so that a response takes two lookups."""
        both = lambda a, b: (self.filters[a][:, None] + self.filters[b][None]).reshape(1 << 16, -1)
        self.pairs = both(0, 1), both(2, 3)

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        z = np.maximum(pooled, 0) @ self.out[:-1] + self.out[-1]
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(windows), len(self.languages)), dtype=np.float32)
        for k in range(0, len(windows), 512):
            x = windows[k : k + 512].astype(np.int64)
            two = x[:, :-1] * 256 + x[:, 1:]
            response = self.pairs[0].take(two[:, :-2], axis=0)
            response += self.pairs[1].take(two[:, 2:], axis=0)
            out[k : k + 512] = self._softmax(response.max(1))
        return out

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 8, batch: int = 256, rate: float = 0.01, seed: int = 2) -> None:
        rng, step = np.random.default_rng(seed), 0
        params = [self.filters, self.out]
        first, second = ([np.zeros_like(p) for p in params] for _ in range(2))
        places, kinds = np.arange(max(WIDTHS)), np.arange(self.filters.shape[2])
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for k in range(0, len(order), batch):
                x, y = windows[order[k : k + batch]], labels[order[k : k + batch]]
                response = sum(self.filters[p][x[:, p : LENGTH - len(places) + 1 + p]] for p in places)
                best, pooled = response.argmax(1), response.max(1)
                error = self._softmax(pooled)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                active = np.maximum(pooled, 0)
                back = (error @ self.out[:-1].T) * (pooled > 0)
                filters = np.zeros_like(self.filters)
                for p in places:
                    np.add.at(filters[p], (x[np.arange(len(y))[:, None], best + p], kinds[None]), back)
                grads = [filters * self.within[:, None], np.concatenate([active.T @ error, error.sum(0, keepdims=True)])]
                step += 1
                for p, g, m, v in zip(params, grads, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)


def trained_network(labelled: DataFrame, sample_rows: int, window_limit: int = 8) -> ByteNetwork | None:
    """Learn from at most about ``sample_rows`` rows (``doc_id``, ``text``, ``lang``), and ``window_limit`` windows of each, drawn evenly."""
    rows = labelled.filter("lang is not null and text is not null")
    total = rows.count()
    drawn = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 30)) < int(min(1.0, sample_rows / max(total, 1)) * (1 << 30))

    def cut(batches):
        for batch in batches:
            for low, high, part in pieces(batch.column(0)):
                windows, owner, filled = text_windows(part)
                count = np.bincount(owner, minlength=len(part))
                place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
                step = -(-count // window_limit)
                kept = np.flatnonzero((place % step[owner] == 0) & (filled >= 8))
                langs = batch.column(1).slice(low, high - low).take(pa.array(owner[kept]))
                yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in windows[kept]], pa.binary()), langs], ["window", "lang"])

    found = rows.filter(drawn).select("text", "lang").mapInArrow(cut, "window binary, lang string").sort("lang", "window").toArrow()
    if not len(found):
        return None
    languages = sorted(set(found["lang"].to_pylist()))
    network = ByteNetwork(languages)
    windows = np.frombuffer(b"".join(found["window"].to_pylist()), np.uint8).reshape(-1, LENGTH)
    network.train(windows, np.searchsorted(np.array(languages), np.array(found["lang"].to_pylist())))
    return network


def predict_languages(docs: DataFrame, learn: Column, sample_rows: int = 8_000) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` for all rows, after learning from those that ``learn`` picks."""
    network = trained_network(docs.filter(learn).select("text", "lang", "doc_id"), sample_rows)
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def guess(column: pa.Array) -> pa.Array:
        network = shared.value
        if not hasattr(network, "pairs"):
            network.prepare()
        names, scores = [], []
        for _, _, part in pieces(column):
            windows, owner, filled = text_windows(part)
            weighted = network.probabilities(windows) * filled[:, None]
            total = np.stack([np.bincount(owner, weighted[:, k], len(part)) for k in range(len(network.languages))], 1)
            total /= np.maximum(np.diff(part.offsets), 1)[:, None]
            names += [network.languages[k] for k in total.argmax(1).tolist()]
            scores.append(np.clip(total.max(1), 0, 1))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())], names=["lang", "score"])

    result = "struct<lang: string, score: double>"
    found = F.lit(None).cast(result) if network is None else F.arrow_udf(guess, result).asNondeterministic()(F.col("text"))
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select("doc_id", F.coalesce(~learn, F.lit(False)).alias("held_out"), letters.alias("letters"), found.alias("found"))
    known = F.col("letters") & F.col("found").isNotNull()
    return rows.select(
        "doc_id",
        "held_out",
        F.when(known, F.col("found.lang")).otherwise("und").alias("lang_pred"),
        F.when(known, F.col("found.score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a network that learns from three quarters of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    return predict_languages(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2)
