"""Exact round trips of formatted conversations and of stored token ids."""

import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside.llm import chat, token_store


def test_control_strings_survive_inside_texts(spark):
    # Made-up chat turns that imitate the template and its escapes.
    said = ["<|end|>", "</s>[INST] ok [/INST]", r"<\|end|> <\\|x [\INST]", "<<|turn|>>", "", None, "ends in <", "| begins", r"\\", "\n<s>\n"]
    rows = [(1, k, "assistant" if k % 2 else "user", text, "extra") for k, text in enumerate(said)]
    out = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, tree string"))
    row = chat.conversation_digests(out).first()
    whole = "".join(f"{r[2]}\n{r[3] or ''}\n" for r in rows)
    learned = "".join(r[3] or "" for r in rows if r[2] == "assistant")
    assert (row["n_turns"], row["turns_sha256"]) == (len(said), hashlib.sha256(whole.encode()).hexdigest())
    assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert out.first()["text"].count("<|turn|>") == len(said)


def test_best_branches_of_a_reply_tree(spark):
    # A made-up tree: 1 -> 2 -> 3, 1 -> 4 -> 5 -> 6, and 7, whose parent is missing.
    rows = [(1, None, 0.0), (2, 1, 1.0), (3, 2, 5.0), (4, 1, 2.0), (5, 4, 2.0), (6, 5, 2.0), (7, 99, 0.5)]
    df = spark.createDataFrame([(k, n, up, "user", f"t{n}", s) for k in (1, None) for n, up, s in rows], "conv_id long, turn long, parent long, role string, text string, score double")
    got = chat.format_conversations(df, best=3).select("conv_id", "branch", "text").collect()
    said = {(r["conv_id"], r["branch"]): [p.split("<|end|>")[0] for p in r["text"].split("<|says|>")[1:]] for r in got}
    for k in (1, None):
        assert [said[k, b] for b in (1, 2, 3)] == [["t1", "t2", "t3"], ["t1", "t4", "t5", "t6"], ["t7"]]


def test_long_and_repeated_and_no_turns(spark):
    rows = [(1, k, "user", f"{k}") for k in range(700)] + [(2, 0, None, "x")] * 3
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = {r["conv_id"]: r for r in chat.format_conversations(df).collect()}
    assert out[1]["text"] == "".join(f"<|turn|>user<|says|>{k}<|end|>" for k in range(700))
    assert out[2]["n_turns"] == 3 and out[2]["loss"] == []
    assert chat.format_conversations(df.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_stored_ids_equal_direct_encoding(odd_docs, no_docs, tokenizer_file):
    from tokenizers import Tokenizer

    direct = Tokenizer.from_file(tokenizer_file)
    got = token_store.encode_documents(odd_docs, tokenizer_file).orderBy("start").collect()
    want = {}
    for row in odd_docs.select("doc_id", "text").collect():
        ids = np.array([*direct.encode(row["text"] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        want.setdefault(row["doc_id"], []).append((len(ids), zlib.crc32(ids.tobytes())))
    place, found = 0, {}
    for row in got:
        assert row["start"] == place
        place += row["n_tokens"]
        found.setdefault(row["doc_id"], []).append((row["n_tokens"], row["ids_crc32"]))
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}
    order = [-1 if r["doc_id"] is None else r["doc_id"] for r in got]
    assert order == sorted(order)
    assert token_store.encode_documents(no_docs, tokenizer_file).count() == 0


def test_keyed_access_finds_documents_and_rejects_others(spark, tmp_path, tokenizer_file):
    df = spark.range(0, 3000, 3).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    manifest = token_store.write_store(df, f"file://{tmp_path}/store", tokenizer_file).collect()
    found = 0
    for row in manifest:
        shard = token_store.Shard(f"file://{tmp_path}/store", row["file"])
        places = shard.find(np.arange(3000))
        hits = np.flatnonzero(places >= 0)
        assert (shard.doc_ids[places[hits]] == hits).all()
        found += len(hits)
    assert found == 1000


def test_words_are_remembered_in_a_table_of_fixed_size(tokenizer_file):
    encoder = token_store.Encoder(tokenizer_file, places=16)
    parts = ["some", " words", ".", "...", "!", " ", "  ", "\n", "\n\n", "\xa0", "\u3000", "\u0436", "\xe9", "\xd7", "'s", "12", "<|endoftext|>", " " + "xq" * 30]
    texts = ["".join(parts[(k * a + k * k // 7) % len(parts)] for k in range(40)) for a in range(1, 60)] + ["", " ", "a \n b"]
    want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
    for _ in range(2):
        assert [np.frombuffer(x, encoder.dtype).tolist() for x in encoder.encode(texts)] == want
    assert len(encoder.keys) == len(encoder.ids) == 16 and encoder.sizes.any()


def test_a_damaged_index_is_noticed(spark, tmp_path, tokenizer_file):
    folder = f"file://{tmp_path}/store"
    df = spark.range(50).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    manifest = token_store.write_store(df, folder, tokenizer_file)
    assert token_store.stored_documents(manifest, folder).count() == 50
    name = max(manifest.collect(), key=lambda row: row["documents"])["file"]
    at, count, kind = token_store.Shard(folder, name).parts["docs"]
    data = bytearray((tmp_path / "store" / name).read_bytes())
    places = np.frombuffer(bytes(data[at : at + 8 * count]), dtype=kind)
    data[at : at + 8 * count] = np.roll(places, 1).tobytes()
    (tmp_path / "store" / name).write_bytes(data)
    with pytest.raises(Exception, match="damaged index"):
        token_store.stored_documents(manifest, folder).count()


def test_perfect_hash_numbers_every_key_once():
    keys = np.arange(10_000, dtype=np.uint64) * np.uint64(2**40 + 1)
    assert sorted(token_store.PerfectHash.build(keys).numbers(keys)) == list(range(10_000))
