"""Token files: the ids of every document in a compact binary form.

Ids are replaced by their frequency rank in the corpus, so that common tokens
take one byte.  A rank takes one to four bytes, least significant first, in the
``data`` column; its length less one takes two bits of the ``control`` column,
four ranks to a byte.  Reading looks the lengths up by control byte.

A folder holds two Parquet tables, ``ranks`` (rank, id) and ``documents`` with
one row per document in ascending id order.  ``part`` numbers the ranges of
document ids in order; ``part_start`` counts the ids before a document in its
range.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm.tokens import shared_encoder
from mercado.llm.workers import share_package

#: NULL ids come before all others.
_FIRST = -1 << 63
#: Lengths in bytes of the four ranks that a control byte describes.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of an array of ranks below 2**32."""
    extra = np.zeros(-(-len(ranks) // 4) * 4, dtype=np.uint8)
    extra[:len(ranks)] = (ranks > 0xFF).view(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    control = extra.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)
    used = np.arange(4) <= extra[:len(ranks), None]
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used]
    return np.bitwise_or.reduce(control, axis=1).astype(np.uint8).tobytes(), data.tobytes()


def decode_ranks(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` ranks that ``encode_ranks`` wrote."""
    lengths = _LENGTHS[np.frombuffer(control, dtype=np.uint8)].reshape(-1)[:count]
    out = np.zeros((count, 4), dtype=np.uint8)
    out[np.arange(4) < lengths[:, None]] = np.frombuffer(data, dtype=np.uint8)
    return out.view("<u4").reshape(-1)


def _tokenize(tokenizer_path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_path)
        end = np.array([end_id], dtype="<u4")
        for batch in batches:
            ids = [np.concatenate([x, end]) for x in encoder.encode_all(batch["text"])]
            small = [x.astype("<u2") if x.max() < 1 << 16 else x for x in ids]
            # The counts of a batch's ids go with its first row.
            counts = np.zeros(encoder.tokenizer.get_vocab_size() + 1, dtype=np.int64)
            for x in ids:
                if len(x) > len(counts) // 8:
                    counts += np.bincount(x, minlength=len(counts))
            some = [x for x in ids if len(x) <= len(counts) // 8]
            for start in range(0, len(some), 200):
                counts += np.bincount(np.concatenate(some[start:start + 200]), minlength=len(counts))
            used = np.flatnonzero(counts)
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids": pa.array([x.tobytes() for x in small], pa.binary()),
                "counts": pa.array([np.stack([used, counts[used]]).tobytes(), *[None] * (len(ids) - 1)][:len(ids)], pa.binary()),
            })
    return run


def _ids(raw: bytes, count: int) -> np.ndarray:
    return np.frombuffer(raw, dtype=f"<u{len(raw) // count}")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for raw in batch["counts"]:
            ids, counts = np.frombuffer(raw.as_buffer(), dtype=np.int64).reshape(2, -1)
            yield pa.record_batch({"id": pa.array(ids), "n": pa.array(counts)})


def _code(ids_by_rank: np.ndarray, bounds: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = np.zeros(int(ids_by_rank.max(initial=0)) + 1, dtype="<u4")
        ranks[ids_by_rank] = np.arange(len(ids_by_rank))
        for batch in batches:
            sizes = batch["n_tokens"].to_pylist()
            coded = [encode_ranks(ranks[_ids(raw, n)]) for raw, n in zip(batch["ids"].to_pylist(), sizes)]
            yield pa.record_batch({
                "part": pa.array(np.searchsorted(bounds, batch["doc_id"].fill_null(_FIRST)), pa.int32()),
                "doc_id": batch["doc_id"],
                "n_tokens": batch["n_tokens"],
                "control": pa.array([c for c, _ in coded], pa.binary()),
                "data": pa.array([d for _, d in coded], pa.binary()),
            })
    return run


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before = 0
    for batch in batches:
        sizes = batch["n_tokens"].to_numpy()
        starts = before + np.cumsum(sizes) - sizes
        before += int(sizes.sum())
        yield pa.record_batch([*batch.columns, pa.array(starts, pa.int64())],
                              names=[*batch.schema.names, "part_start"])


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> None:
    """Tokenize the ``text`` of ``documents`` and write token files to ``folder``,
    which must be new and on shared storage.

    ``end_id`` follows each document's ids, so a NULL or empty text is that one
    id.  Rows that share a ``doc_id`` all stay, in any order.  Only ``doc_id``
    and ``text`` are read.  The ids are first written below ``folder`` as they
    are, with counts, to code them without tokenizing twice."""
    spark = documents.sparkSession
    share_package(spark)
    raw_folder = os.path.join(folder, "raw_ids")
    (documents.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(_tokenize(tokenizer_path, end_id), "doc_id long, n_tokens long, ids binary, counts binary")
     .write.option("compression", "lz4").parquet(raw_folder))
    raw = spark.read.parquet(raw_folder)

    # One row per id of the vocabulary, which the tokenizer bounds.
    counts = raw.select("counts").filter("counts IS NOT NULL").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    ids = [row["id"] for row in counts.orderBy(F.desc("n"), "id").select("id").collect()]
    (spark.createDataFrame(list(enumerate(ids)), "rank long, id long").coalesce(1)
     .write.parquet(os.path.join(folder, "ranks")))

    # Ranges of document ids with about as many documents each.
    parts = max(raw.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    bounds = raw.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    columns = "part int, doc_id long, n_tokens long, control binary, data binary"
    (raw.select("doc_id", "n_tokens", "ids").mapInArrow(_code(np.array(ids, dtype=np.int64), bounds or []), columns)
     .repartitionById(len(bounds or []) + 1, "part").sortWithinPartitions("doc_id")
     .mapInArrow(_number, f"{columns}, part_start long")
     .write.option("compression", "zstd").parquet(os.path.join(folder, "documents")))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    share_package(spark)
    ranks = spark.read.parquet(os.path.join(folder, "ranks")).orderBy("rank").select("id").collect()
    ids_by_rank = np.array([row["id"] for row in ranks], dtype="<u4")
    files = spark.read.parquet(os.path.join(folder, "documents"))

    # One row per written range.
    before, starts = 0, []
    for row in files.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect():
        starts.append((row["part"], before))
        before += row["n"]
    starts = dict(starts)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("control", "data", "n_tokens")))
            first = np.array([starts[p] for p in batch["part"].to_pylist()], dtype=np.int64)
            yield pa.record_batch({
                "doc_id": batch["doc_id"],
                "start": pa.array(first + batch["part_start"].to_numpy(), pa.int64()),
                "n_tokens": batch["n_tokens"],
                "ids": pa.array([ids_by_rank[decode_ranks(*row)].tobytes() for row in rows], pa.binary()),
            })

    return files.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
