"""Two Bloom filters over a whole corpus: keys seen once, and keys seen again.

Their bits are dealt out in slices. Tasks send the bit positions of their keys to the task that
owns a slice, which marks each in the first filter or, if it is there already, in the second.
Only the second is collected and broadcast. Its size is a parameter and does not depend on the
data: a larger corpus than it was made for lets more unrepeated keys through, and never hides a
repeated one. What follows must therefore confirm the keys that pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from courtside.llm.words import mix

SLICE_BITS = 1 << 23


def positions(keys: np.ndarray, bits: int, probe: int) -> np.ndarray:
    return mix(keys + np.uint64(0x632BE59BD9B4E019 * (probe + 1) % 2**64)) & np.uint64(bits - 1)


def seen_again(
    rows: DataFrame, keys_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int, probes: int
) -> Broadcast:
    """The second filter. ``keys_of`` yields 64-bit keys of a batch, each once per document; ``bits``: a power of two."""

    def send(batches):
        for batch in batches:
            for keys in keys_of(batch):
                at = np.sort(np.concatenate([positions(keys, bits, p) for p in range(probes)]))
                owner = (at // np.uint64(SLICE_BITS)).astype(np.int64)
                slices, first = np.unique(owner, return_index=True)
                inside = (at % np.uint64(SLICE_BITS)).astype(np.uint32)
                parts = [x.tobytes() for x in np.split(inside, first[1:])] if len(slices) else []
                yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int64()), pa.array(parts, pa.binary())], ["slice", "bits"])

    def mark(batches):
        # All bits of a slice come one after the other, so a task holds one slice at a time.
        own, once, twice = None, None, None
        for batch in batches:
            for k, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                if k != own:
                    if own is not None:
                        yield full(own, twice)
                    own, once, twice = k, np.zeros(SLICE_BITS, dtype=bool), np.zeros(SLICE_BITS, dtype=bool)
                at = np.frombuffer(packed.as_buffer(), dtype=np.uint32)
                twice[at[once[at]]] = True
                twice[at[1:][at[1:] == at[:-1]]] = True
                once[at] = True
        if own is not None:
            yield full(own, twice)

    def full(k, marks):
        return pa.RecordBatch.from_arrays([pa.array([k]), pa.array([np.packbits(marks).tobytes()], pa.binary())], ["slice", "bits"])

    schema = "slice long, bits binary"
    made = rows.mapInArrow(send, schema).repartition("slice").sortWithinPartitions("slice").mapInArrow(mark, schema)
    filled = np.zeros(max(bits, SLICE_BITS) // 8, dtype=np.uint8)
    for k, packed in made.toLocalIterator():
        filled[k * SLICE_BITS // 8 : (k + 1) * SLICE_BITS // 8] = np.frombuffer(packed, dtype=np.uint8)
    return rows.sparkSession.sparkContext.broadcast(filled)


def maybe_repeated(filled: np.ndarray, keys: np.ndarray, bits: int, probes: int) -> np.ndarray:
    """Whether each key may be in a filter; true for all that are."""
    found = np.ones(len(keys), dtype=bool)
    for p in range(probes):
        at = positions(keys, bits, p)
        found &= (filled[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1
    return found
