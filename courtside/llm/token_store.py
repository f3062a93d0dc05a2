"""Token ids as raw binary shards with keyed access in constant time.

Documents are encoded in ascending ``doc_id`` order and written as one file for each range of ids:

    ids of all documents, little-endian, 2 bytes each if the vocabulary allows, else 4
    doc_id and end position (8 bytes each) of every document, in order
    a minimal perfect hash index over the distinct doc_ids: level bits, fingerprints, documents
    a JSON footer with the place and type of each part, and its length in 8 bytes

The index finds a document by probing a few bit positions. A stored fingerprint rejects keys that
the shard does not hold. Files go through the Arrow file system of the folder's URI. Every attempt
of a task writes its own file, and only those of successful attempts are listed in the manifest.

``doc_id`` must be a whole number; null counts as the least one, and is read back as null. Null text
is an empty text, which has only the end id. Rows that repeat a ``doc_id`` are stored one after the
other; a lookup finds the first. An empty table gives no shard. Further columns are not stored.
"""

from __future__ import annotations

import json
import os
import string
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.tables import written
from courtside.llm.words import SPACE, Texts, mix
from courtside.session import new_run_dir

NO_ID = -(2**63)
MANIFEST = "file string, first_id long, documents long, ids long"

# White space of the byte-level pre-tokenizer beyond ASCII, as numbers of three bytes, and the first bytes of these characters.
_WIDE = "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))
_WIDE_SPACE = np.array([int.from_bytes(c.encode().ljust(3, b"\0"), "big") for c in _WIDE])
_WIDE_LEAD = np.isin(np.arange(256), list(b"\xc2\xe1\xe2\xe3"))
# Marks, and what they start a new token after: ASCII letters and digits, and letters of two bytes by their first one.
_MARK = np.isin(np.arange(256), list(b".,;:!?"))
_WORD = np.isin(np.arange(256), list((string.ascii_letters + string.digits).encode()))
_LETTER_LEAD = np.isin(np.arange(256), list(b"\xc4\xc5\xd0\xd1"))


def _spaces(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to white space."""
    space, at = SPACE[data], np.flatnonzero(_WIDE_LEAD[data])
    near = np.concatenate([data, np.zeros(2, np.uint8)]).astype(np.int64)
    three = data[at] >= 0xE0
    found = np.isin(near[at] << 16 | near[at + 1] << 8 | np.where(three, near[at + 2], 0), _WIDE_SPACE)
    space[at[found]] = space[at[found] + 1] = True
    space[at[found & three] + 2] = True
    return space


def _cut(data: np.ndarray, offsets: np.ndarray) -> Texts:
    """Cut texts where the pre-tokenizer always does, so that each piece has the same ids wherever it stands.

    A word takes one space before it along; what else is in a run of white space stays together. Marks after a word are a piece.
    """
    space, cut = _spaces(data), np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    opens = np.flatnonzero(space[:-1] & ~space[1:] & ~cut[1:-1]) + 1
    last = opens - 1
    for _ in range(2):
        last -= (data[last] & 0xC0) == 0x80
    cut[1:-1] |= ~space[:-1] & space[1:]
    cut[last] = True
    cut[opens[data[last] != 32]] = True
    marks = np.flatnonzero(_MARK[data])
    marks = marks[marks > 1]
    cut[marks[_WORD[data[marks - 1]] | _LETTER_LEAD[data[marks - 2]]]] = True
    starts = np.flatnonzero(cut[:-1])
    return Texts(data, offsets, starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, offsets))


class Encoder:
    """A byte-level BPE tokenizer that remembers the ids of words.

    Each word has one place in a table of fixed size, by its 64-bit hash; a new word takes the place of an older one.
    ``places``: a power of two. Words with more than ``WIDTH`` ids are not remembered.
    """

    WIDTH = 8

    def __init__(self, file: str, places: int = 1 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(file)
        self.special = [str(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.line_break = self.tokenizer.encode("\n", add_special_tokens=False).ids[-1]
        self.keys, self.sizes = np.zeros(places, np.uint64), np.zeros(places, np.int8)
        self.ids = np.zeros((places, self.WIDTH), self.dtype)

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some texts, one after the other, and how many each has."""
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([x for own in ids for x in own], self.dtype), np.array([len(own) for own in ids], np.int64)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same from one call for many words: line breaks keep them apart, and no word holds one."""
        ids = self._each(["\n".join(words)])[0]
        breaks = np.flatnonzero(ids == self.line_break)
        if len(breaks) != len(words) - 1:
            return self._each(words)
        return np.delete(ids, breaks), np.diff(np.concatenate([[-1], breaks, [len(ids)]])) - 1

    def _letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of ASCII letters, which the pre-tokenizer leaves whole but for its sign for a space."""
        tokenize = self.tokenizer.model.tokenize
        ids = [[token.id for token in tokenize(word.replace(" ", "\u0120"))] for word in words]
        return np.array([x for own in ids for x in own], self.dtype), np.array([len(own) for own in ids], np.int64)

    def _new(self, texts: Texts, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of some pieces, and how many each has."""
        raw = texts.data.tobytes()
        pieces = [raw[a:b].decode() for a, b in zip(texts.starts[at].tolist(), texts.ends[at].tolist())]
        kind = np.array([0 if x.isascii() and x.lstrip(" ").isalpha() else 1 + x.isspace() for x in pieces])
        sizes, found = np.zeros(len(at), np.int64), []
        for k, encode in enumerate((self._letters, self._words, self._each)):
            ids, sizes[kind == k] = encode([pieces[i] for i in np.flatnonzero(kind == k).tolist()])
            found.append(ids)
        out, of = np.zeros(sizes.sum(), self.dtype), np.repeat(kind, sizes)
        for k, ids in enumerate(found):
            out[of == k] = ids
        return out, sizes

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of every text, the same as from one call of the tokenizer for each."""
        whole = [k for k, text in enumerate(texts) if any(s in text for s in self.special)]
        raw = [text.encode() for text in texts]
        for k in whole:
            raw[k] = b""
        cut = _cut(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
        keys = cut.hashes()
        place = (keys & np.uint64(len(self.keys) - 1)).astype(np.int64)
        ids, sizes = self.ids[place], self.sizes[place].astype(np.int64)
        lacking = np.flatnonzero((self.keys[place] != keys) | (sizes == 0))
        long = np.zeros(0, self.dtype)
        if len(lacking):
            _, first, number = np.unique(keys[lacking], return_index=True, return_inverse=True)
            new = lacking[first]
            found, counts = self._new(cut, new)
            begin = np.cumsum(counts) - counts
            rows = found[np.minimum(begin[:, None] + np.arange(self.WIDTH), len(found) - 1)]
            ids[lacking], sizes[lacking] = rows[number], counts[number]
            long = np.concatenate([long, *(found[begin[k] : begin[k] + counts[k]] for k in number[counts[number] > self.WIDTH])])
            short = np.flatnonzero(counts <= self.WIDTH)
            short = short[np.unique(place[new[short]], return_index=True)[1]]
            at = place[new[short]]
            self.keys[at], self.sizes[at], self.ids[at] = keys[new[short]], counts[short], rows[short]
        out, of_long = np.zeros(sizes.sum(), self.dtype), np.repeat(sizes > self.WIDTH, sizes)
        out[~of_long] = ids[(np.arange(self.WIDTH) < sizes[:, None]) & (sizes <= self.WIDTH)[:, None]]
        out[of_long] = long
        packed, ends = out.tobytes(), np.concatenate([[0], np.cumsum(sizes)])[cut.first] * self.dtype.itemsize
        done = [packed[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
        for k in whole:
            done[k] = self._each([texts[k]])[0].tobytes()
        return done


_encoders: dict[str, Encoder] = {}


def encoder(file: str) -> Encoder:
    """One encoder for each worker process, so that tasks share the remembered words."""
    if file not in _encoders:
        _encoders[file] = Encoder(file)
    return _encoders[file]


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (mix(keys ^ np.uint64(0xA5A5A5A55A5A5A5A)) >> np.uint64(32)).astype("<u4")


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1. A key takes the first level where no other one has its slot."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        ends = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.ranks = [np.cumsum(x, dtype=np.int64) - x + before for x, before in zip(levels, ends)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            size = len(keys) + len(keys) // 2 + 8
            at = _slots(keys, len(levels), size)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or any number for a key that was not among those built from."""
        out = np.full(len(keys), -1, dtype=np.int64)
        left = np.arange(len(keys))
        for level, (alone, rank) in enumerate(zip(self.levels, self.ranks)):
            at = _slots(keys[left], level, len(alone))
            out[left[alone[at]]] = rank[at[alone[at]]]
            left = left[~alone[at]]
        return out


def _write_shard(folder: str, texts: Iterator[tuple[np.ndarray, list[bytes]]], dtype: np.dtype) -> tuple | None:
    files, path = FileSystem.from_uri(folder)
    name, ids, ends, place = f"{uuid.uuid4().hex}.ids", [], [], 0
    with files.open_output_stream(f"{path}/{name}") as out:
        for own, packed in texts:
            ids.append(own)
            sizes = np.array([len(x) // dtype.itemsize for x in packed], dtype=np.int64)
            ends.append(place + np.cumsum(sizes))
            place += int(sizes.sum())
            out.write(b"".join(packed))
        doc_ids, ends = np.concatenate(ids).astype("<i8"), np.concatenate(ends).astype("<i8")
        keys, first = np.unique(doc_ids, return_index=True)
        index = PerfectHash.build(keys.view(np.uint64))
        number = index.numbers(keys.view(np.uint64))
        prints, docs = np.zeros(len(keys), "<u4"), np.zeros(len(keys), "<i8")
        prints[number], docs[number] = _fingerprints(keys.view(np.uint64)), first
        at, footer = place * dtype.itemsize, {"ids": [0, place, dtype.str], "levels": [len(x) for x in index.levels]}
        bits = np.packbits(np.concatenate(index.levels))
        for part, values in (("doc_ids", doc_ids), ("ends", ends), ("bits", bits), ("prints", prints), ("docs", docs)):
            footer[part] = [at, len(values), values.dtype.str]
            at += out.write(values.tobytes())
        end = json.dumps(footer).encode()
        out.write(end + len(end).to_bytes(8, "little"))
    return name, int(doc_ids[0]), len(doc_ids), place


class Shard:
    """One file, with its index in memory and its ids on disk."""

    def __init__(self, folder: str, name: str):
        files, path = FileSystem.from_uri(folder)
        self.file = files.open_input_file(f"{path}/{name}")
        size = self.file.size()
        length = int.from_bytes(self.file.read_at(8, size - 8), "little")
        self.parts = json.loads(self.file.read_at(length, size - 8 - length))
        self.doc_ids, self.ends, self.prints, self.docs = map(self.read, ("doc_ids", "ends", "prints", "docs"))
        self.starts = np.concatenate([[0], self.ends[:-1]])
        sizes = self.parts["levels"]
        self.index = PerfectHash(np.split(np.unpackbits(self.read("bits"), count=sum(sizes)).astype(bool), np.cumsum(sizes)[:-1]))

    def read(self, part: str, begin: int = 0, end: int | None = None) -> np.ndarray:
        at, n, kind = self.parts[part]
        width = np.dtype(kind).itemsize
        return np.frombuffer(self.file.read_at(((n if end is None else end) - begin) * width, at + begin * width), dtype=kind)

    def find(self, doc_ids: np.ndarray) -> np.ndarray:
        """The place of each document in the shard, -1 if it isn't there."""
        keys = np.asarray(doc_ids, dtype="<i8").view(np.uint64)
        number = self.index.numbers(keys)
        there = (number >= 0) & (self.prints[number] == _fingerprints(keys))
        return np.where(there, self.docs[number], -1)

    def ids(self, place: int) -> np.ndarray:
        return self.read("ids", int(self.starts[place]), int(self.ends[place]))


def write_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Encode all documents into shards in ``folder``. Returns the manifest: one row for each file, by ``first_id``."""
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path, recursive=True)

    def encoded(batches, dtype):
        for batch in batches:
            for k in range(0, len(batch), 200):
                part = batch.slice(k, 200)
                own = encoder(tokenizer_file).encode([x or "" for x in part.column(1).to_pylist()])
                yield part.column(0).to_numpy(), [x + np.array([end_id], dtype).tobytes() for x in own]

    def write(batches):
        batches = (b for b in batches if len(b))
        first = next(batches, None)
        if first is not None:
            dtype = encoder(tokenizer_file).dtype
            row = _write_shard(folder, encoded((b for part in ([first], batches) for b in part), dtype), dtype)
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["file", "first_id", "documents", "ids"])

    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(rows.mapInArrow(write, MANIFEST), "token-manifest").orderBy("first_id")


def _numbered(doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a shard, and the number of each among rows with the same id."""
    _, counts = np.unique(doc_ids, return_counts=True)
    return np.sort(doc_ids), np.arange(len(doc_ids)) - np.repeat(np.cumsum(counts) - counts, counts)


def stored_documents(manifest: DataFrame, folder: str) -> DataFrame:
    """Read the shards back: for every document, its place among all ids and a checksum of its own.

    Each document is found through the index of its shard. The driver holds one row per shard.
    """
    start, shards = 0, []
    for row in manifest.collect():
        shards.append((row["file"], start))
        start += row["ids"]

    def read(batches):
        for batch in batches:
            for name, begin in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                shard = Shard(folder, name)
                asked, repeat = _numbered(shard.doc_ids)
                place = shard.find(asked) + repeat
                if (place < repeat).any() or (place >= len(asked)).any() or (shard.doc_ids[place] != asked).any():
                    raise ValueError(f"damaged index in {name}")
                sums = np.array([zlib.crc32(shard.ids(k).astype("<u4").tobytes()) for k in place.tolist()], dtype=np.int64)
                values = [asked, begin + shard.starts[place], (shard.ends - shard.starts)[place], sums]
                yield pa.RecordBatch.from_arrays([pa.array(np.asarray(v, dtype=np.int64)) for v in values], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spark = manifest.sparkSession
    listed = spark.createDataFrame(shards, "file string, start long").repartition(max(1, len(shards)))
    found = listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write a store in a new folder of the shared work folder, and list what it holds."""
    folder = new_run_dir(docs.sparkSession, "token-store")
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return stored_documents(write_store(docs, folder, file), folder)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Place, number and checksum of every document's token ids."""
    return encode_documents(spark.read.parquet(f"{root}/documents.parquet"))
