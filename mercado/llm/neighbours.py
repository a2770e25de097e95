"""Approximate nearest neighbours by a permutation index.

Nearness is the inner product.  Every vector is represented by the order of its
nearest pivots, which are a few hundred of the vectors themselves.  An index block
posts some thousand vectors in one inverted file per pivot, with the pivot's place
in each vector's order.  A query adds up, over its own nearest pivots, how little
the places differ (the footrule distance of the orders), and the best share of each
block is ranked by the true inner product.

Vectors get one more component that brings all to the same length, so that the
nearest by angle are also those with the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercado.llm.workers import share_package

_INDEX = "block int, ids binary, vectors binary, members binary, places binary, starts binary"


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without vectors that are NULL,
    empty or zero or have a component that is NULL or not finite."""
    vector = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    return vector.filter(
        F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))
        & F.exists("embedding", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _orders(vectors: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The ``nearest`` pivots of each vector, nearest first."""
    near = vectors @ pivots.T
    nearest = min(nearest, len(pivots))
    found = np.argpartition(-near, nearest - 1, axis=1)[:, :nearest]
    return np.take_along_axis(found, np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable"), 1)


def _level(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
    return np.hstack([vectors, rest[:, None]])


class PermutationIndex:
    """An index over ``embeddings`` (``vec_id``, ``embedding`` of one dimension).

    ``pivots`` vectors, picked by a hash of their ids, are all that the index is
    fitted on; every vector is indexed.  ``blocks`` has one row per ``block_size``
    vectors or so and can be written to a table."""

    def __init__(self, embeddings: DataFrame, pivots: int = 512, nearest: int = 64, block_size: int = 8192):
        share_package(embeddings.sparkSession)
        vectors = usable_vectors(embeddings)
        length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))
        count, longest = vectors.agg(F.count("*"), F.max(length)).first()
        chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
        longest, nearest = longest or 0.0, min(nearest, len(chosen))
        points = _level(np.array([row["embedding"] for row in chosen]), longest) if chosen else np.zeros((0, 1))

        def build(table: pa.Table) -> pa.Table:
            matrix = _matrix(table["embedding"].combine_chunks())
            pivot = _orders(_level(matrix, longest), points, nearest).ravel()
            order = np.argsort(pivot, kind="stable")
            row = {
                "block": [table["block"][0].as_py()],
                "ids": [table["vec_id"].to_numpy().astype("<i8").tobytes()],
                "vectors": [matrix.astype("<f8").tobytes()],
                "members": [(order // nearest).astype("<i4").tobytes()],
                "places": [(order % nearest).astype("<i2").tobytes()],
                "starts": [np.searchsorted(pivot[order], np.arange(len(points) + 1)).astype("<i8").tobytes()],
            }
            types = [pa.int32(), *[pa.binary()] * 5]
            return pa.table({k: pa.array(v, t) for (k, v), t in zip(row.items(), types)})

        self.points, self.nearest = points, nearest
        self.count_of_blocks = max(1, -(-count // block_size))
        block = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(self.count_of_blocks)).cast("int")
        self.blocks = (vectors.withColumn("block", block).select("block", "vec_id", "embedding")
                       .groupBy("block").applyInArrow(build, _INDEX))

    def search(self, queries: DataFrame, k: int = 20, share: float = 0.15, query_block: int = 1024) -> DataFrame:
        """The ``k`` nearest vectors found for each row of ``queries`` (``vec_id``,
        ``embedding``): ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``,
        ties to the smaller id.  A vector is never its own neighbour; with up to
        ``k`` others, all are returned.  Unusable queries have no rows.

        Of each block, the ``share`` with the closest orders is ranked, and all
        that tie with the last of them."""
        points, nearest, blocks = self.points, self.nearest, self.count_of_blocks
        queries = usable_vectors(queries)
        parts = max(1, -(-queries.count() // query_block))

        def gather(table: pa.Table) -> pa.Table:
            matrix = _matrix(table["embedding"].combine_chunks())
            return pa.table({
                "query_ids": pa.array([table["vec_id"].to_numpy().astype("<i8").tobytes()], pa.binary()),
                "query_vectors": pa.array([matrix.astype("<f8").tobytes()], pa.binary()),
            })

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                    yield _nearest_in_block(row, points, nearest, k, share)

        part = F.pmod(F.xxhash64("vec_id", F.lit(4)), F.lit(parts)).cast("int")
        packed = queries.withColumn("part", part).groupBy("part").applyInArrow(
            gather, "query_ids binary, query_vectors binary")
        # Each block of queries visits each block of the index.
        visits = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        found = visits.join(self.blocks, "block").mapInArrow(
            compare, "query_id long, found array<struct<score: double, vec_id: long>>")
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.select("query_id", F.inline("found"))
                .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))


def _nearest_in_block(row: dict, points: np.ndarray, nearest: int, k: int, share: float) -> pa.RecordBatch:
    ids = np.frombuffer(row["ids"], "<i8")
    vectors = np.frombuffer(row["vectors"], "<f8").reshape(len(ids), -1)
    members, places = np.frombuffer(row["members"], "<i4"), np.frombuffer(row["places"], "<i2")
    starts = np.frombuffer(row["starts"], "<i8")
    query_ids = np.frombuffer(row["query_ids"], "<i8")
    queries = np.frombuffer(row["query_vectors"], "<f8").reshape(len(query_ids), -1)
    orders = _orders(np.hstack([queries, np.zeros((len(queries), 1))]), points, nearest)
    ranked = max(int(share * len(ids)), min(len(ids), 4 * k))
    found = []
    for query_id, query, order in zip(query_ids, queries, orders):
        closeness = np.zeros(len(ids), dtype=np.int32)
        for place, pivot in enumerate(order):
            posted = slice(starts[pivot], starts[pivot + 1])
            closeness[members[posted]] += nearest - np.abs(places[posted] - place)
        last = np.partition(closeness, len(ids) - ranked)[len(ids) - ranked]
        chosen = np.flatnonzero((closeness >= last) & (ids != query_id))
        # Summed row by row, so that equal vectors get equal scores.
        scores = (vectors[chosen] * query).sum(axis=1)
        best = np.lexsort((ids[chosen], -scores))[:k]
        found.append([{"score": s, "vec_id": i} for s, i in zip(scores[best].tolist(), ids[chosen][best].tolist())])
    kind = pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())]))
    return pa.record_batch({"query_id": pa.array(query_ids, pa.int64()), "found": pa.array(found, kind)})
