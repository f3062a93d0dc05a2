"""Drop lines that many documents share, and keep each in the last document that has it.

A line's key is the line without outer white space, with A-Z lower-cased. Two Bloom filters over all
keys single out those that may occur in several documents. Only these are shuffled, and counted
exactly by their text.

Null text stays null. An empty text is one empty line. Rows with the same ``doc_id`` count as one
document and lose the same lines. Rows without a ``doc_id`` neither count nor lose lines. An empty
table gives an empty result. The columns ``n_lines`` and ``n_dropped`` replace columns of these names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.filters import SLICE_BITS, maybe_repeated, seen_again
from courtside.llm.tables import written
from courtside.llm.words import Texts, mix, pieces


def line_keys(texts: Texts, min_chars: int) -> tuple[np.ndarray, ...]:
    """Document, line number, first byte, end and hash of every key with at least ``min_chars`` code points."""
    starts, ends, first = texts.lines()
    word, after = np.searchsorted(texts.starts, starts), np.searchsorted(texts.starts, ends)
    line = np.flatnonzero(after > word)
    begin, end = texts.starts[word[line]], texts.ends[after[line] - 1]
    long = texts.characters(begin, end) >= min_chars
    line, begin, end = line[long], begin[long], end[long]
    owner = np.searchsorted(first, line, side="right") - 1
    return owner, line, begin, end, texts.hashes(begin, end)


def _of(owner: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return mix(keys + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3, filter_bits: int = 1 << 31, probes: int = 2
) -> DataFrame:
    """Documents without the lines that at least ``min_docs`` documents have; the largest ``doc_id`` keeps them.

    The Bloom filters grow with the text. ``filter_bits``: their greatest size, 256 MB by default and a power of two.
    Beyond it, more unrepeated lines are shuffled and counted; the result stays the same.
    """
    rows = docs.select("doc_id", "text").filter("doc_id is not null")

    def keys_of(batch):
        for _, _, texts in pieces(batch.column(1)):
            owner, _, _, _, keys = line_keys(texts, min_chars)
            yield keys[np.unique(_of(owner, keys), return_index=True)[1]]

    length = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = min(max(1 << int(10 * length // max(min_chars, 1)).bit_length(), SLICE_BITS), filter_bits)
    again = seen_again(rows, keys_of, bits, probes)

    def suspects(batches):
        for batch in batches:
            for low, _, texts in pieces(batch.column(1)):
                owner, _, begin, end, keys = line_keys(texts, min_chars)
                at = np.unique(_of(owner, keys), return_index=True)[1]
                at = at[maybe_repeated(again.value, keys[at], bits, probes)]
                raw = texts.data.tobytes()
                lines = [raw[a:b] for a, b in zip(begin[at].tolist(), end[at].tolist())]
                ids = batch.column(0).take(pa.array(owner[at] + low))
                yield pa.RecordBatch.from_arrays([ids, pa.array(keys[at].view(np.int64)), pa.array(lines, pa.binary())], ["doc_id", "hash", "line"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = written(rows.mapInArrow(suspects, f"doc_id {id_type}, hash long, line binary"), "line-suspects")
    shared = (
        found.dropDuplicates(["line", "doc_id"])
        .groupBy("line")
        .agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
        .filter(F.col("n") >= min_docs)
        .drop("n")
    )
    drops = found.join(written(shared, "shared-lines"), "line").filter("doc_id <> keeper")
    drops = drops.groupBy("doc_id").agg(F.collect_set("hash").alias("hashes"))
    joined = docs.drop("n_lines", "n_dropped").alias("docs").join(drops.alias("drops"), F.col("docs.doc_id") == F.col("drops.doc_id"), "left")
    kept = F.arrow_udf(_without(min_chars), "struct<text: string, n_lines: bigint, n_dropped: bigint>").asNondeterministic()
    joined = joined.select("docs.*", kept(F.col("docs.text"), F.col("drops.hashes")).alias("kept lines"))
    columns = [F.col("`kept lines`.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in joined.columns[:-1]]
    return joined.select(*columns, "`kept lines`.n_lines", "`kept lines`.n_dropped")


def _without(min_chars: int):
    def drop(column: pa.Array, hashes: pa.Array) -> pa.Array:
        out, n_lines, n_dropped = [], [], []
        for low, high, texts in pieces(column):
            own = hashes.slice(low, high - low)
            gone = np.zeros(0, dtype=np.uint64)
            if own.null_count < len(own):
                of = np.repeat(np.arange(len(own)), own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                gone = _of(of, own.flatten().to_numpy().view(np.uint64))
            owner, line, _, _, keys = line_keys(texts, min_chars)
            dropped = np.isin(_of(owner, keys), gone)
            first = texts.lines()[2]
            counts = np.bincount(owner[dropped], minlength=len(own))
            text = column.slice(low, high - low).to_pylist()
            at = np.searchsorted(line[dropped], first)
            for doc in np.flatnonzero(counts).tolist():
                lost = set((line[dropped][at[doc] : at[doc + 1]] - first[doc]).tolist())
                text[doc] = "\n".join(x for k, x in enumerate(text[doc].split("\n")) if k not in lost)
            out += text
            n_lines.append(np.diff(first))
            n_dropped.append(counts)
        values = [pa.array(np.concatenate(x).astype(np.int64) if x else [], pa.int64()) for x in (n_lines, n_dropped)]
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), *values], names=["text", "n_lines", "n_dropped"])

    return drop


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its lines, how many it loses, and the digest of the text that stays."""
    docs = drop_shared_lines(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return docs.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
