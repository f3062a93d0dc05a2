"""Periodic runs against a plain search on made-up texts."""

import hashlib
import random
import re

import pytest
from made_up import SCHEMA, prose, rows_of

from courtside.llm import periodic_runs


def plain_runs(words, min_length, exponent):
    """All runs, found by trying every period."""
    runs = []
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(min_length, exponent * period):
                stretch = words[start : start + length]
                if not any(stretch[q:] == stretch[:-q] for q in range(1, period)):
                    runs.append((start, length, period))
            start = end + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def plain_collapsed(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts():
    rnd = random.Random(5)
    texts = []
    for _ in range(250):
        words = []
        while len(words) < rnd.choice([10, 60, 200]):
            part = [rnd.choice("ab" if rnd.random() < 0.7 else "abcdeA") for _ in range(rnd.randint(1, 14))]
            words += part * rnd.choice([1, 1, 2, 3, 5, 9])
            if rnd.random() < 0.3:
                words += part[: rnd.randint(0, len(part))]
        texts.append("".join(w + rnd.choice([" ", "  ", "\n", "\t "]) for w in words))
    thue_morse = " ".join("ab"[k.bit_count() % 2] for k in range(5000))
    return [*texts, thue_morse, "same " * 3000, prose(1, 400) + " " + "x y z " * 40 + prose(2, 300), (prose(3, 30) + " ") * 40]


@pytest.mark.parametrize("min_length, exponent", [(24, 3), (6, 2)])
def test_runs_equal_a_plain_search(spark, min_length, exponent):
    texts = [t for t in made_up_texts() if exponent == 3 or len(t) < 3000]
    df = spark.createDataFrame(rows_of(texts), SCHEMA).repartition(3)
    found = 0
    for row in periodic_runs.with_runs(df, min_length, exponent).select("text", "found.*").collect():
        words = row["text"].split()
        want = plain_runs(words, min_length, exponent)
        assert [tuple(r) for r in row["runs"]] == want
        assert row["collapsed"] == plain_collapsed(words, want)
        found += len(want)
    assert found > 100


def test_digests_of_odd_rows(spark, odd_docs, no_docs):
    looped = spark.createDataFrame(rows_of(["a b " * 12 + "c " * 36, "é ñ " * 30], first_id=5000), SCHEMA)
    rows = periodic_runs.run_digests(odd_docs.unionByName(looped)).collect()
    assert len(rows) == odd_docs.count() + 2
    by_id = {r["doc_id"]: r for r in rows}
    first = by_id[5000]
    assert (first["n_runs"], first["start"], first["length"], first["period"], first["exponent_milli"]) == (2, 24, 36, 1, 36000)
    assert first["runs_sha256"] == hashlib.sha256(b"0,24,2\n24,36,1\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"a b c").hexdigest()
    assert by_id[5001]["collapsed_sha256"] == hashlib.sha256("é ñ".encode()).hexdigest()
    blank = by_id[100]
    assert (blank["n_runs"], blank["start"], blank["exponent_milli"]) == (0, None, None)
    assert blank["runs_sha256"] == blank["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
    for row in odd_docs.filter("doc_id > 3").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        assert by_id[row["doc_id"]]["collapsed_sha256"] == hashlib.sha256(" ".join(words).encode()).hexdigest()
    assert periodic_runs.run_digests(no_docs).count() == 0
