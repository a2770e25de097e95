"""Finding out which 64-bit keys of a corpus are frequent, in bounded memory.

Every task sends each key of its texts once, with its count; keys are shuffled by
their first bits, as 32-bit remainders.  The answer is a bitmap of fixed size.  It
holds every frequent key and some others, so it may only spare work: what it lets
through must still be counted or compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mercado.llm.workers import share_package

#: Makes arrays of keys from a batch of rows.
Keys = Callable[[pa.RecordBatch], Iterator[np.ndarray]]
#: Keys that a task holds before it sends them.
_HELD = 4_000_000
#: Make several hashes of one remainder.
_FACTORS = np.array([1, 0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def bucket_bits(rows: DataFrame) -> int:
    """Bits of a bucket number, so that there are two to four buckets for every
    partition that ``rows`` are read in: a bucket's share of the input stays level
    as the input grows."""
    spark = rows.sparkSession
    parts = max(2 * rows.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    return min((parts - 1).bit_length(), 20)


def bucket_cuts(keys: np.ndarray, bits: int) -> Iterator[tuple[int, slice]]:
    """Bucket numbers of sorted ``keys`` and where each one's keys lie."""
    buckets = (keys >> np.uint64(64 - bits)).astype(np.int64)
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    for start, end in zip(first, [*first[1:], len(keys)]):
        yield int(buckets[start]), slice(start, end)


def _cells(rest: np.ndarray, i: int, bits: int) -> np.ndarray:
    """The cell of each 32-bit remainder under the ``i``-th hash."""
    return rest * _FACTORS[i] >> np.uint32(32 - bits)


class KeyFilter:
    """A Bloom filter for each value of the keys' first bits.  ``bitmap`` has a row of bits
    for each, ``hashes`` says how many of them a key sets."""

    def __init__(self, bitmap: np.ndarray, hashes: np.ndarray):
        self.bitmap, self.hashes = bitmap, hashes

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be frequent."""
        head, bits = len(self.bitmap).bit_length() - 1, self.bitmap.shape[1].bit_length() + 2
        open_ = np.arange(len(keys))
        for i in range(int(self.hashes.max())):
            row = (keys[open_] >> np.uint64(64 - head)).astype(np.int64)
            cell = _cells((keys[open_] << np.uint64(head) >> np.uint64(32)).astype(np.uint32), i, bits)
            hit = self.bitmap[row, cell >> np.uint32(3)] >> (cell & np.uint32(7)).astype(np.uint8) & 1 == 1
            # Further hashes than a row has say nothing about its keys.
            open_ = open_[hit | (self.hashes[row] <= i) if i else hit]
        found = np.zeros(len(keys), dtype=bool)
        found[open_] = True
        return found


def frequent_keys(rows: DataFrame, keys_of: Keys, least: int, bits: int = 27) -> KeyFilter:
    """The keys that ``keys_of`` makes ``least`` times or more (at most 255) from all
    ``rows``, as a bitmap of ``2 ** bits`` bits."""
    share_package(rows.sparkSession)
    head = bucket_bits(rows)
    bits = max(bits, head + 3)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        counts = np.minimum(counts, 255).astype(np.uint8)
        rest = (keys << np.uint64(head) >> np.uint64(32)).astype("<u4")
        found = [(b, rest[at].tobytes(), counts[at].tobytes()) for b, at in bucket_cuts(keys, head)]
        buckets, rests, numbers = zip(*found)
        return pa.record_batch({"bucket": pa.array(buckets, pa.int32()), "rest": pa.array(rests, pa.binary()),
                                "counts": pa.array(numbers, pa.binary())})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for keys in keys_of(batch):
                held.append(keys)
                size += len(keys)
                if size >= _HELD:
                    yield packed(held)
                    held, size = [], 0
        if size:
            yield packed(held)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        for batch in batches:
            for bucket, rest, counts in zip(batch["bucket"].to_pylist(), batch["rest"], batch["counts"]):
                held.setdefault(bucket, []).append((np.frombuffer(rest.as_buffer(), dtype="<u4"),
                                                    np.frombuffer(counts.as_buffer(), dtype=np.uint8)))
        for bucket, parts in held.items():
            rest, counts = (np.concatenate(some) for some in zip(*parts))
            order = np.argsort(rest)
            rest, counts = rest[order], counts[order].astype(np.int64)
            first = np.flatnonzero(np.diff(rest.astype(np.int64), prepend=-1))
            frequent = rest[first][np.add.reduceat(counts, first) >= least]
            cells = np.zeros(1 << (bits - head), dtype=np.uint8)
            hashes = min(max(round(0.7 * len(cells) / max(len(frequent), 1)), 1), len(_FACTORS))
            for i in range(hashes):
                cells[_cells(frequent, i, bits - head)] = 1
            yield pa.record_batch({"bucket": pa.array([bucket], pa.int32()), "hashes": pa.array([hashes], pa.int32()),
                                   "bitmap": pa.array([np.packbits(cells, bitorder="little").tobytes()], pa.binary())})

    slices = (rows.mapInArrow(send, "bucket int, rest binary, counts binary")
              .repartitionById(1 << head, "bucket").mapInArrow(add, "bucket int, hashes int, bitmap binary"))
    bitmap = np.zeros((1 << head, 1 << (bits - head - 3)), dtype=np.uint8)
    hashes = np.ones(1 << head, dtype=np.int64)
    for row in slices.collect():  # 2 ** bits bits in all
        bitmap[row["bucket"]], hashes[row["bucket"]] = np.frombuffer(row["bitmap"], dtype=np.uint8), row["hashes"]
    return KeyFilter(bitmap, hashes)
