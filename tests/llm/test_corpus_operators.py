"""Corpus operators against plain Python on small made-up rows."""

import collections
import hashlib
import math
import re

import numpy as np
import pyarrow as pa
import pytest
from made_up import SCHEMA, WORDS, prose, rows_of
from pyspark.sql import functions as F

from courtside.llm import decontamination, jaccard_join, language_id, language_model, line_dedup, mixing
from courtside.llm import quality_classifier, quality_rules
from courtside.llm.components import connected_components
from courtside.llm.words import split

SPACE = "\t\n\x0b\x0c\r "


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def pairs(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_line_dedup_equals_plain_python(spark):
    common, other = "A line that many documents share", "shared by two documents only"
    texts = [f"{prose(k, 12)}\n  {common.upper() if k % 2 else common}\t\n{other if k < 2 else prose(k + 50, 9)}\nshort" for k in range(8)]
    out = line_dedup.drop_shared_lines(spark.createDataFrame(rows_of(texts), SCHEMA)).orderBy("doc_id").collect()
    for k, row in enumerate(out):
        lines = texts[k].split("\n")
        kept = lines if k == 7 else [lines[0], *lines[2:]]
        assert (row["text"], row["n_lines"], row["n_dropped"]) == ("\n".join(kept), 4, 4 - len(kept))


def test_line_dedup_of_odd_rows(odd_docs, no_docs):
    out = line_dedup.drop_shared_lines(odd_docs)
    assert pairs(out, "doc_id", "text") == pairs(odd_docs, "doc_id", "text")
    assert line_dedup.drop_shared_lines(no_docs).count() == 0


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_jaccard_join_equals_all_pairs(spark, odd_docs, n, percent):
    texts = []
    for k in range(12):
        base = prose(k, 15 + 12 * k).split()
        texts.append(" ".join(base))
        for cut in range(1, 9):
            changed = list(base)
            changed[(cut * 7) % len(base) : (cut * 7) % len(base) + cut // 2] = WORDS[:cut // 3]
            texts.append(" ".join(changed))
    df = spark.createDataFrame(rows_of(texts, first_id=1000), SCHEMA).unionByName(odd_docs.filter("doc_id is not null").dropDuplicates(["doc_id"]))
    sets = {}
    for row in df.select("doc_id", "text").collect():
        w = words(row["text"])
        sets[row["doc_id"]] = {tuple(w[i : i + n]) for i in range(max(len(w) - n + 1, 1))} if w else set()
    group = {k: k for k in sets}

    def find(k):
        while group[k] != k:
            k = group[k]
        return k

    ids = sorted(sets)
    for i in ids:
        for j in ids:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                group[b] = a
    want = sorted(((k, len(sets[k]), find(k)) for k in ids), key=str)
    assert pairs(jaccard_join.similar_groups(df, n, percent), "doc_id", "n_shingles", "component_id") == want


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = jaccard_join.one_of_each_group(odd_docs)
    ids = [r[0] for r in kept.select("doc_id").collect()]
    assert kept.columns == odd_docs.columns and ids.count(None) == 2
    assert set(ids) == {r[0] for r in odd_docs.select("doc_id").collect()} and len(ids) == len(set(ids)) + 1
    assert jaccard_join.one_of_each_group(no_docs).count() == 0


def test_joins_with_few_documents_do_not_shuffle_texts(spark):
    """Even where no table is small enough to be broadcast by itself."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        texts = [prose(k // 2, 40) for k in range(20)]
        kept = jaccard_join.one_of_each_group(spark.createDataFrame(rows_of(texts), SCHEMA))
        assert sorted(r[0] for r in kept.select("doc_id").collect()) == list(range(0, 20, 2))
        assert "SortMergeJoin" not in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)


def test_connected_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (100, 95), (7, 7)], "a long, b long")
    assert {(r["id"], r["component"]) for r in connected_components(links).collect()} == {(k, 0) for k in range(1, 41)} | {(95, 90), (100, 90)}


def test_mix_meets_targets_and_repeats(spark, odd_docs, no_docs):
    rows = rows_of([prose(k, 20 + k % 50) for k in range(600)]) + rows_of([prose(k, 30) for k in range(90)], source="b", first_id=1000)
    df = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(df, (3, 1), 1.5, 2.0)
    totals = got.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"), F.max("size").alias("most"), F.max("copies").alias("copies"))
    for row in totals.collect():
        assert abs(row["taken"] - row["target"]) < row["most"] and row["copies"] <= 2
    assert pairs(got, "doc_id", "copies") == pairs(mixing.mix_sources(df.repartition(5), (3, 1), 1.5, 2.0), "doc_id", "copies")
    assert mixing.mix_sources(odd_docs).count() == odd_docs.count()
    assert mixing.mixture(no_docs).count() == 0 and mixing.mixture(odd_docs).columns == odd_docs.columns


def test_targets_reshare_what_full_sources_cannot_take():
    assert mixing.source_targets([100, 100, 1000], [3, 1, 2], 1.5, 2.0) == [200.0, 200.0, 1400.0]


def test_quality_counts_equal_plain_python(odd_docs, no_docs):
    for row in quality_rules.measured(odd_docs).select("text", "counts.*").collect():
        text, w = row["text"] or "", re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        windows = collections.defaultdict(list)
        for k in range(len(w) - 7):
            windows[tuple(w[k : k + 8])].append(k)
        repeated = {k + i for at in windows.values() if len(at) > 1 for k in at for i in range(8)}
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in quality_rules.COUNTS[:5]) == want
    assert quality_rules.accepted(no_docs).count() == 0


def test_quality_rules_reject_what_stands_out_in_its_group(spark):
    noisy = [" ".join(f"{w} |" for w in prose(k, 40).split()) for k in range(5)]
    df = spark.createDataFrame(rows_of([prose(k, 50) for k in range(300)]) + rows_of(noisy, first_id=1000), SCHEMA)
    kept = {r[0] for r in quality_rules.accepted(df).select("doc_id").collect()}
    assert kept == set(range(300))


def test_quality_rules_reject_junk_that_fills_much_of_a_source(spark):
    noisy = lambda seeds: [" ".join(f"{w} |||" for w in prose(k, 40).split()) for k in seeds]
    good = rows_of([prose(k, 50) for k in range(600)]) + rows_of([prose(k, 50) for k in range(600, 700)], source="b", first_id=600)
    junk = rows_of(noisy(range(250)), first_id=1000) + rows_of(noisy(range(250, 400)), source="b", first_id=2000)
    kept = {r[0] for r in quality_rules.accepted(spark.createDataFrame(good + junk, SCHEMA)).select("doc_id").collect()}
    assert kept == set(range(700))


@pytest.mark.parametrize("head", [1 << 19, 40])
def test_language_model_counts_and_scores(odd_docs, head):
    got = language_model.score_texts(odd_docs, F.col("doc_id") % 5 != 0, filter_bits=1 << 23, head=head).collect()
    docs = [(r[0], [*words(r[1]), None]) for r in odd_docs.select("doc_id", "text").collect()]
    counts = collections.Counter(w for i, ws in docs if i is not None and i % 5 for w in ws)
    total = sum(counts.values())
    base = lambda ws: sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
    want = sorted((str(i), len(ws), sum(w in counts for w in ws), round(base(ws), 3)) for i, ws in docs)
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 3)) for r in got) == want
    assert all(r["train_tokens"] == total and r["score"] <= 0 for r in got)
    assert sum(r["score"] for r in got) > sum(r["base_score"] for r in got)


def test_language_model_probabilities_add_up_to_one_at_most(spark):
    df = spark.createDataFrame([("a b a b a c a b c a b",), ("b c a b",)], "text string")
    counts = language_model.count_ngrams(df, 3).cache()
    known = counts.filter("part is null").toPandas()
    model = language_model.Model(*language_model.all_parts(counts, 3), language_model.VALUES[known["level"].astype(int)].sum() + 0.1 * (len(known) + 1))
    grams = np.append(np.unique([language_model.tokens(split(pa.array([w])))[0][0] for w in "abc"]), language_model.END)
    assert sorted(language_model.word_keys(grams).view(np.int64)) == sorted(known["gram"])
    for before in grams:
        ends = [model.log10(np.array([before, w], dtype=np.uint64))[1] for w in grams]
        assert 0.3 < sum(10**x for x in ends) <= 1.001


def test_language_model_scores_alike_with_a_broadcast_and_a_split_filter(spark, odd_docs):
    df = spark.createDataFrame(rows_of([prose(k, 200) for k in range(40)], first_id=1000), SCHEMA).unionByName(odd_docs).repartition(3)
    scores = lambda bits: sorted((str(r["doc_id"]), round(r["score"], 6)) for r in language_model.score_texts(df, F.col("doc_id") % 4 != 0, filter_bits=bits, part_bytes=1 << 12).collect())
    assert scores(1 << 23) == scores(1 << 10)


def test_language_model_looks_up_keys_of_many_pieces_together(monkeypatch):
    keys = np.sort(language_model.mix(np.arange(1, 601, dtype=np.uint64)))
    bits = language_model.filled(keys[:300], np.full(300, 3))
    asked = [("a", 0, bits)] + [("a", k, keys[k::60].tobytes()) for k in range(1, 60)] + [("b", k, keys[k::60].tobytes()) for k in range(1, 3)]
    rows = [(ord(part), f"piece {k}" if k else None, data) for part, k, data in asked]
    batch = pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["part", "piece", "data"])
    calls, levels = [], language_model.Model.levels
    monkeypatch.setattr(language_model.Model, "levels", lambda model, own: calls.append(len(own)) or levels(model, own))
    found = pa.Table.from_batches(language_model.answered([batch])).to_pylist()
    assert calls == [590] and [r["piece"] for r in found] == [r[1] for r in rows[1:]]
    alone = language_model.Model([len(bits)], bits)
    assert all(row["data"] == levels(alone, keys[k::60]).astype(np.uint8).tobytes() for k, row in enumerate(found[:59], 1))
    assert all(row["data"] == bytes(10) for row in found[59:])  # a part without bits knows no key


def test_language_model_counts_hold_in_the_filter():
    rng = np.random.default_rng(3)
    keys, n = np.unique(rng.integers(0, 2**63, 20000, dtype=np.uint64)), rng.zipf(1.8, 20000)
    level = np.searchsorted(language_model.LEAST, np.minimum(n, 10**9), side="right") - 1
    bits = language_model.filled(keys, level)
    model = language_model.Model([len(bits)], bits)
    found = model.levels(keys)
    assert (found >= level).all() and (found > level).mean() < 0.02
    assert (model.levels(rng.integers(2**63, 2**64, 20000, dtype=np.uint64)) > 0).mean() < 0.02


def test_language_model_knows_pairs_seen_once(spark):
    df = spark.createDataFrame(rows_of(["a b c d e f g h", "a b c d e f g h", "h g f e d c b a"]), SCHEMA)
    scores = {r["doc_id"]: r["score"] for r in language_model.score_texts(df, F.col("doc_id") == 0, filter_bits=1 << 23).collect()}
    assert scores[1] > scores[2] + 2


def test_language_model_of_no_rows(no_docs):
    assert language_model.score_texts(no_docs, F.lit(True), filter_bits=1 << 23).count() == 0


def test_language_id_on_held_out_texts(spark, odd_docs, no_docs):
    turned = str.maketrans("aeioulnr", "uoiaeßñé")
    rows = rows_of([prose(k, 25) for k in range(150)], "x") + rows_of([prose(k, 25).translate(turned) for k in range(150)], "y", first_id=150)
    df = spark.createDataFrame(rows, SCHEMA).unionByName(odd_docs.filter("lang is null").withColumn("doc_id", F.col("doc_id") + 1000))
    got = language_id.predict_languages(df, F.col("doc_id") % 4 != 2).join(df.select("doc_id", "lang", "text"), "doc_id").collect()
    right = [r["lang_pred"] == r["lang"] for r in got if r["held_out"] and r["lang"]]
    assert sum(right) > 0.95 * len(right) > 60
    assert all(0 <= r["score"] <= 1 and r["lang_pred"] == "und" for r in got if not r["text"] or not r["text"].strip())
    assert language_id.predict_languages(no_docs, F.lit(True)).count() == 0
    assert {r["lang_pred"] for r in language_id.predict_languages(df, F.lit(False)).collect()} == {"und"}


def test_quality_classifier_finds_junk_without_labels(spark, odd_docs, no_docs):
    good = [prose(k, 60) for k in range(300)]
    junk = [" ".join(f"{w}%%%" for w in prose(k, 50).split()) for k in range(20)] + [" ".join(f"{w} " * 8 for w in WORDS[k : k + 8]) for k in range(20)]
    df = spark.createDataFrame(rows_of(good + junk), SCHEMA)
    kept = {r["doc_id"] for r in quality_classifier.classify_quality(df).filter("kept").collect()}
    assert len(kept & set(range(300))) > 290 and not kept - set(range(300))
    odd = quality_classifier.classify_quality(odd_docs)
    assert odd.count() == odd_docs.count() and odd.filter("kept and (text is null or trim(text) = '')").count() == 0
    assert quality_classifier.classify_quality(no_docs).count() == 0


def test_leaks_are_found_with_other_values(spark, odd_docs, no_docs):
    item = "Yesterday my friend Anna had 12 apples and gave 5 km of them to Anna before noon."
    texts = [
        f"Well then. {item} And so on.",
        "yesterday my friend Bob had 7 apples, and gave 9km of them to Bob before noon!".replace("yesterday", "Yesterday"),
        "Yesterday my friend Bob had 7 apples and gave 9 km of them to Tim before noon.",
        "Yesterday my friend had a nap.",
        prose(1, 80),
    ]
    benchmark = spark.createDataFrame([(1, item, 0), (2, "", 0), (3, None, 0), (4, "a nap", 0), (None, item, 0)], "item_id long, text string, doc_id int")
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    assert pairs(decontamination.benchmark_leaks(docs, benchmark), "doc_id", "item_id") == [(0, 1), (1, 1), (3, 4)]
    assert pairs(decontamination.without_leaks(docs, benchmark), "doc_id") == [(2,), (4,)]
    assert decontamination.without_leaks(odd_docs, benchmark).count() == odd_docs.count()
    assert decontamination.benchmark_leaks(no_docs, benchmark).count() == 0
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_values_of_a_window_are_cut_out_once(spark, odd_docs):
    windows = decontamination.template_windows(odd_docs, "doc_id", [5]).drop("window")
    assert windows._jdf.queryExecution().optimizedPlan().toString().count("slice(") == 1


def test_leaks_are_found_next_to_variants_of_the_same_item(spark):
    item = "Yesterday my friend Anna had 12 apples and gave 5 of them to Anna, so 12 minus 5 were left."
    variants = [item.replace("Anna", name).replace("12", a).replace("5", b) for name, a, b in (("Bob", "9", "3"), ("Zoe", "80", "70"), ("Abe", "10", "11"))]
    texts = [f"{item} {v}" for v in variants] + [f"{v} {item}" for v in variants] + [" ".join(variants)]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = decontamination.benchmark_leaks(spark.createDataFrame(rows_of(texts), SCHEMA), benchmark)
    assert {r["doc_id"]: r["n_found"] == r["n_windows"] for r in got.collect()} == dict.fromkeys(range(7), True)


def test_leaks_are_found_in_other_case_and_wrapping(spark):
    item = "On Monday my friend Anna Berg had 12 apples and gave 5 km of them to Carl, who ate some."
    texts = [item.lower(), item.upper(), item.replace(" ", "\n"), item.replace(" ", " \u00a0"), item.lower().replace("12", "30"), item.replace("Anna", "Zoe").replace(" ", "\n  ")]
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = decontamination.benchmark_leaks(spark.createDataFrame(rows_of(texts), SCHEMA), benchmark)
    assert {r["doc_id"]: r["n_found"] == r["n_windows"] for r in got.collect()} == dict.fromkeys(range(6), True)


def test_line_digests_use_whole_texts(spark, tmp_path):
    spark.createDataFrame(rows_of([None, "a\nb"]), SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    out = line_dedup.documents_without_shared_lines(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [r["kept_sha256"] for r in out] == [hashlib.sha256(x).hexdigest() for x in (b"", b"a\nb")]
    assert [r["n_lines"] for r in out] == [1, 2]


def test_number_lists_match_only_their_own_numbers(spark):
    items = spark.createDataFrame([(1, "Sort these: 3, 7, 12, 15, 21, 30 and 45"), (2, "3, 7, 12, 15, 21, 30, 45")], "item_id long, text string")
    texts = ["prices 101 102 103 104 105 106 107 108 109 and more", "see 3 7 12 15 21 30 45 here", f"{prose(1, 20)} sort these: 3, 7, 12, 15, 21, 30 and 45"]
    found = decontamination.benchmark_leaks(spark.createDataFrame(rows_of(texts), SCHEMA), items)
    assert pairs(found, "doc_id", "item_id") == [(1, 2), (2, 1)]


def test_filters_return_rows_unchanged(odd_docs):
    """Columns named like those that the operators add keep their values."""
    want = {str(r) for r in odd_docs.collect()}
    for kept in (quality_rules.accepted(odd_docs), mixing.mixture(odd_docs), jaccard_join.one_of_each_group(odd_docs)):
        assert kept.columns == odd_docs.columns and {str(r) for r in kept.collect()} <= want


def test_texts_of_one_template_open_few_pairs(spark, monkeypatch):
    """Texts that share most words, yet are not similar, are hardly ever compared with each other."""
    rnd, opened, real = np.random.default_rng(1), [], jaccard_join.written
    monkeypatch.setattr(jaccard_join, "written", lambda df, name: (out := real(df, name), opened.append(out.count()) if name == "opened-pairs" else None)[0])
    for size in (300, 600):
        texts = [" ".join(f"x{rnd.integers(10**9)}" if rnd.random() < 0.08 else f"w{k}" for k in range(150 + 12 * (j == 0))) for j in range(size)]
        assert jaccard_join.similar_groups(spark.createDataFrame(rows_of(texts), SCHEMA)).filter("doc_id <> component_id").count() == 0
    assert max(opened) < 600
