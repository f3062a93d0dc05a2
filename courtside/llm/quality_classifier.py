"""Classify documents by quality without labels: weak rules vote, and a linear scorer learns from them.

Each rule looks at one sign of junk and votes good or bad, or abstains. Expectation maximisation finds from
the agreement of their votes how often each rule is right, and from that the probability
that a document is good. A linear scorer over hashed word features learns from these probabilities
on a bounded sample, then scores all documents. It also judges where the rules abstain.

A text without words, null included, has score 0 and is not kept. If there are no votes to learn from, the
scorer gives 0.5 to all others. Repeated rows each get the same score. An empty table gives an empty
result. The columns ``score`` and ``kept`` replace columns of these names; all others pass unchanged.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.quality_rules import COUNTS, text_counts
from courtside.llm.words import Texts, mix, pieces

FEATURES, KINDS = 1 << 12, 4


def votes(counts: dict) -> list[np.ndarray]:
    """One array for each rule: 2 for good, 1 for bad, 0 if it abstains."""
    words, lines = np.maximum(counts["n_words"], 1), np.maximum(counts["n_lines"], 1)
    vote = lambda bad, good: np.where(counts["n_words"] == 0, 0, np.where(bad, 1, np.where(good, 2, 0)))
    symbols, repeats = counts["n_symbols"] / words, counts["n_repeat_words"] / words
    stutters, length = counts["n_stutters"] / words, counts["word_chars"] / words
    again = counts["n_dup_lines"] / lines
    return [
        vote((symbols > 0.25) | (stutters > 0.15), (symbols < 0.02) & (stutters < 0.05)),
        vote((symbols > 0.15) | (repeats > 0.4), (symbols < 0.05) & (repeats < 0.1)),
        vote((stutters > 0.1) | (again > 0.4), (stutters < 0.03) & (again < 0.05)),
        vote((symbols > 0.4) | (stutters > 0.3) | (repeats > 0.6), (symbols < 0.1) & (stutters < 0.1) & (repeats < 0.3)),
        vote((length < 2.5) | (length > 14), (length > 3.5) & (length < 10)),
    ]


def _pattern(texts: Texts) -> np.ndarray:
    """The votes of all rules on each document as one number in base 3."""
    given = votes(dict(zip(COUNTS, text_counts(texts))))
    return reduce(lambda total, vote: total * 3 + vote, given, np.zeros(len(texts), dtype=np.int64))


RULES = 5


def good_chances(patterns: np.ndarray, rows: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """For every vote pattern, seen in so many rows, the chance that a document is good; and how often each rule is right."""
    given = patterns[:, None] // 3 ** np.arange(RULES - 1, -1, -1) % 3
    good, bad = (given == 2).sum(1), (given == 1).sum(1)
    chance = np.where(good > bad, 0.9, np.where(bad > 0, 0.1, 0.5))
    prior = 0.02 * rows.sum() * np.array([[0.7, 0.3], [0.1, 0.9]])  # a rule is mostly right unless the votes say otherwise
    for _ in range(rounds):
        weight = np.stack([(1 - chance) * rows, chance * rows], 1)
        share = (weight.sum(0) + 1) / (weight.sum() + 2)
        # of each rule: how likely bad and good documents get a bad or good vote, where it votes
        likely = np.stack([(given == v).T @ weight for v in (1, 2)], 2) + prior
        likely /= likely.sum(2, keepdims=True)
        told = np.concatenate([np.ones((RULES, 2, 1)), likely], 2)
        log = np.log(share) + sum(np.log(told[k][:, given[:, k]]).T for k in range(RULES))
        chance = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
    return chance, likely[:, 0, 0] * share[0] + likely[:, 1, 1] * share[1]


def word_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Document and hashed features of every word: length, ending, the ending before it, and whether it repeats the last word."""
    owner, words = texts.owners(), texts.hashes()
    if not len(words):
        return owner, np.zeros((KINDS, 0), dtype=np.int64)
    last = texts.data[texts.ends - 1].astype(np.uint64)
    second = np.where(texts.ends - texts.starts > 1, texts.data[np.maximum(texts.ends - 2, 0)], 0).astype(np.uint64)
    again = np.concatenate([[False], (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])]).astype(np.uint64)
    before = np.where(np.concatenate([[True], owner[1:] != owner[:-1]]), 0, np.roll(last, 1)).astype(np.uint64)
    length = np.minimum(texts.ends - texts.starts, 20).astype(np.uint64)
    signs = [length, last * np.uint64(256) + second, before * np.uint64(256) + last, again]
    return owner, np.stack([(mix(x * np.uint64(8) + np.uint64(k + 1)) % np.uint64(FEATURES)).astype(np.int64) for k, x in enumerate(signs)])


def fitted_weights(doc: np.ndarray, feature: np.ndarray, share: np.ndarray, chance: np.ndarray, rounds: int = 300, rate: float = 0.3) -> np.ndarray:
    """Logistic regression on the share of each feature in a document; the last weight is the offset."""
    weights, first, second = (np.zeros(FEATURES + 1) for _ in range(3))
    for step in range(1, rounds + 1):
        score = np.bincount(doc, share * weights[feature], len(chance)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - chance) / len(chance)
        grad = np.append(np.bincount(feature, share * error[doc], FEATURES), error.sum()) + 1e-7 * weights
        first += 0.1 * (grad - first)
        second += 0.01 * (grad**2 - second)
        weights -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    return weights


def learned_scorer(docs: DataFrame, sample_rows: int) -> np.ndarray:
    """Weights learned from about ``sample_rows`` rows, with votes counted over all rows."""

    def vote(batches):
        for batch in batches:
            parts = [np.unique(_pattern(part), return_counts=True) for _, _, part in pieces(batch.column(0))]
            for pattern, n in parts:
                yield pa.RecordBatch.from_arrays([pa.array(pattern), pa.array(n)], ["pattern", "n"])

    def features(batches):
        for batch in batches:
            for _, _, part in pieces(batch.column(0)):
                owner, keys = word_features(part)
                flat, n = np.unique((owner * FEATURES + keys).ravel(), return_counts=True)
                ends = np.concatenate([[0], np.cumsum(np.bincount(flat // FEATURES, minlength=len(part)))]).astype(np.int32)
                share = n / np.repeat(np.maximum(part.counts(), 1), np.diff(ends))
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in ((flat % FEATURES).astype(np.int32), share.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([pa.array(_pattern(part)), *lists], ["pattern", "feature", "share"])

    texts = docs.select("text", "doc_id").filter("text is not null")
    counted = texts.mapInArrow(vote, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
    counted = counted.sort("pattern").toArrow()  # at most 3 ** RULES rows
    if not len(counted):
        return np.zeros(FEATURES + 1)
    patterns, n = (x.to_numpy() for x in counted.columns)
    chance, _ = good_chances(patterns, n)
    drawn = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 30)) < int(min(1.0, sample_rows / n.sum()) * (1 << 30))
    sample = texts.filter(drawn).mapInArrow(features, "pattern long, feature array<int>, share array<float>").toArrow()
    if not len(sample):
        return np.zeros(FEATURES + 1)
    sample = sample.combine_chunks()
    feature, share = (sample[c].combine_chunks() for c in ("feature", "share"))
    doc = np.repeat(np.arange(len(sample)), feature.value_lengths().to_numpy())
    wanted = chance[np.searchsorted(patterns, sample["pattern"].to_numpy())]
    return fitted_weights(doc, feature.flatten().to_numpy(), share.flatten().to_numpy().astype(float), wanted)


def classify_quality(docs: DataFrame, sample_rows: int = 10_000, least: float = 0.5) -> DataFrame:
    """Add ``score`` (0 to 1) and ``kept``, whether it is at least ``least``."""
    shared = docs.sparkSession.sparkContext.broadcast(learned_scorer(docs, sample_rows))

    def score(column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for _, _, part in pieces(column):
            owner, keys = word_features(part)
            total = np.bincount(owner, shared.value[keys].sum(0), len(part)) / np.maximum(part.counts(), 1) + shared.value[-1]
            out.append(np.where(part.counts() > 0, 1 / (1 + np.exp(-np.clip(total, -50, 50))), 0.0))
        return pa.array(np.concatenate(out))

    scored: Column = F.arrow_udf(score, "double").asNondeterministic()(F.col("text"))
    return docs.drop("score", "kept").withColumn("score", scored).withColumn("kept", (F.col("score") >= least) & (F.col("score") > 0))


def classified_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    return classify_quality(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")).select("doc_id", "score", "kept")
