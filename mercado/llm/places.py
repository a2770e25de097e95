"""Marked places in texts, sent back to the documents they belong to."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercado.llm.key_filter import bucket_cuts
from mercado.llm.texts import mix

#: Stands for a NULL id, which sorts first.
NO_ID = -1 << 63
#: Row ``id`` and ``version`` (a hash of its text), and a word or line of it.
PLACE = np.dtype([("id", "<i8"), ("version", "<i4"), ("start", "<i4")])


def row_keys() -> list[Column]:
    """``id`` and ``version`` of the rows of a table with ``doc_id`` and ``text``."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.hash("text").alias("version")]


def after_first(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by key and place; in it, whether each place is the first with its key,
    and whether it comes after that one."""
    order = np.lexsort((places["version"], places["start"], places["id"], keys))
    keys, at = keys[order], places[order]
    new = np.ones(len(keys), dtype=bool)
    new[1:] = keys[1:] != keys[:-1]
    first = at[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(at) else at
    return order, new, (at["id"] != first["id"]) | (at["start"] != first["start"])


def by_home(found: np.ndarray, bits: int) -> pa.RecordBatch:
    """Packed places, by bucket of their row."""
    home = mix(found["id"].view(np.uint64))
    order = np.argsort(home)
    rows = [(b, found[order[at]].tobytes()) for b, at in bucket_cuts(home[order], bits)]
    return pa.record_batch({"bucket": pa.array([b for b, _ in rows], pa.int32()),
                            "places": pa.array([part for _, part in rows], pa.binary())})


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = [np.frombuffer(part.as_buffer(), dtype=PLACE) for batch in batches for part in batch["places"]]
    found = np.concatenate([*parts, np.empty(0, PLACE)])
    found = found[np.lexsort((found["version"], found["id"]))]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found["id"][1:] != found["id"][:-1]) | (found["version"][1:] != found["version"][:-1])
    cuts = np.flatnonzero(new)
    offsets = pa.array([*cuts, len(found)], pa.int32())
    yield pa.record_batch({"id": pa.array(found["id"][cuts]), "version": pa.array(found["version"][cuts]),
                           "starts": pa.ListArray.from_arrays(offsets, pa.array(found["start"]))})


def places_of_rows(packed: DataFrame, bits: int) -> DataFrame:
    """``id``, ``version`` and ``starts`` (an array, may repeat) of all places that
    ``by_home`` packed."""
    return packed.repartitionById(1 << bits, "bucket").mapInArrow(_gather, "id long, version int, starts array<int>")
