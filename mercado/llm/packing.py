"""Packing documents into training sequences without padding.

A document's token ids are cut into pieces whose lengths are powers of two: as
many pieces of the full sequence length as fit, then one for every binary digit
of the rest, longest first.  Each piece is a sequence of its own, so no sequence
crosses documents, and batches are drawn from sequences of one length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm.tokens import shared_encoder
from mercado.llm.workers import share_package

_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
           "sequence_id long, offset long")
_IDS_PER_BATCH = 4_000_000


def binary_lengths(n: int, longest: int) -> np.ndarray:
    """Powers of two up to ``longest``, itself one, that add up to ``n``."""
    full, rest = divmod(n, longest)
    digits = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return np.array([longest] * full + digits, dtype=np.int64)


def pack(documents: DataFrame, tokenizer_path: str, end_id: int, longest: int = 4096) -> DataFrame:
    """One row per piece of each document: ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence, which is always 0.

    ``longest`` must be a power of two.  ``end_id`` follows each document's ids,
    so a NULL or empty text is one piece of one id.  Rows that share a ``doc_id``
    are packed apart.  Only ``doc_id`` and ``text`` are read."""
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    share_package(documents.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        end = np.array([end_id], dtype="<u4")
        sequence = TaskContext.get().partitionId() << 33
        columns, held = [[] for _ in range(6)], 0

        def rows() -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            arrays.append(pa.array(np.zeros(len(columns[0]), dtype=np.int64)))
            return pa.record_batch(arrays, names=[c.split()[0] for c in _SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode_all(batch["text"])):
                ids = np.concatenate([ids, end])
                lengths = binary_lengths(len(ids), longest)
                starts = np.cumsum(lengths) - lengths
                for start, length in zip(starts.tolist(), lengths.tolist()):
                    row = (doc_id, start, length, ids[start:start + length].tobytes(), len(ids), sequence)
                    for column, value in zip(columns, row):
                        column.append(value)
                    sequence += 1
                held += len(ids)
                if held >= _IDS_PER_BATCH:
                    yield rows()
                    columns, held = [[] for _ in range(6)], 0
        yield rows()

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _SCHEMA)


def write_buckets(packed: DataFrame, folder: str) -> DataFrame:
    """Write packed sequences to ``folder``, which must be new and on shared storage, with a
    subfolder for each length, and read them back.  Batches of one length come from one
    subfolder."""
    packed.write.option("compression", "zstd").partitionBy("length").parquet(folder)
    return packed.sparkSession.read.schema(packed.schema).parquet(folder).select(*packed.columns)
