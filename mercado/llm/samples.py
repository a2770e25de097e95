"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_class(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each value of ``label``, all rows of rarer ones,
    chosen by a hash of ``doc_id`` so that every run picks the same."""
    sizes = rows.groupBy(label).agg(F.count("*").alias("class_size"))
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(17)), F.lit(1 << 40)) / (1 << 40)
    return rows.join(F.broadcast(sizes), label).filter(place * F.col("class_size") < most).drop("class_size")
