"""Ordered selections: top-n lists, highest-and-lowest lists, per-group ranks
and a distributed global row number."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado.session import ensure_checkpoint_dir


def top_n(df: DataFrame, order: Sequence[Column], n: int | None) -> DataFrame:
    """Sort by ``order``; keep the first ``n`` rows (all when ``n`` is None).

    Sort plus limit plans as a per-partition top-n and a final merge
    (``TakeOrderedAndProject``), never a full sort.
    """
    ordered = df.orderBy(*order)
    return ordered if n is None else ordered.limit(n)


def top_and_bottom(df: DataFrame, metric: str, n: int, tie_break: Sequence[str],
                   tag: str = "category", labels=("Highest", "Lowest")) -> DataFrame:
    """The ``n`` rows with the largest and the ``n`` with the smallest
    ``metric``, tagged with ``labels``; ties go to ``tie_break`` ascending.
    A row can be in both lists.  NULL metrics sort after the largest and
    before the smallest, as in ascending SQL order."""
    ties = [F.col(c).asc() for c in tie_break]
    high = (df.orderBy(F.col(metric).desc_nulls_last(), *ties).limit(n)
            .withColumn(tag, F.lit(labels[0])))
    low = (df.orderBy(F.col(metric).asc_nulls_first(), *ties).limit(n)
           .withColumn(tag, F.lit(labels[1])))
    return high.unionByName(low)


def rank_within(df: DataFrame, partition_by: Sequence[str], order: Sequence[Column],
                name: str = "rank", n: int | None = None) -> DataFrame:
    """Number rows 1, 2, ... within each partition in ``order``; keep ranks up
    to ``n``.  With a limit Spark plans a group-limit before the shuffle, so
    each partition sends at most ``n`` rows per group."""
    w = Window.partitionBy(*partition_by).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w))
    return ranked if n is None else ranked.where(F.col(name) <= n)


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add each row's 0-based position in a total ``order`` over the whole
    DataFrame, without gathering rows into one partition.

    The rows are range-partitioned and sorted, materialised once with a
    reliable checkpoint (so the numbering is fixed even if tasks rerun), and
    numbered within partitions.  Per-partition counts, one row per partition,
    give each partition's offset.  ``order`` must be total (end with a unique
    key) for positions to be reproducible.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    sorted_rows = (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                   .withColumn("_row_id", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    part = F.shiftright("_row_id", 33)
    local = F.col("_row_id") - F.shiftleft(part, 33)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1))).fillna(0, ["_offset"])
    return (sorted_rows.withColumn("_part", part)
            .join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, F.col("_offset") + local)
            .drop("_part", "_offset", "_row_id"))


def group_median(df: DataFrame, keys: Sequence[str], value: str, name: str = "median") -> DataFrame:
    """Exact median of ``value`` per group of ``keys`` (mean of the two middle
    values for an even count; NULLs skipped).

    Rows are placed with ``global_position`` and each group's one or two
    middle positions are picked by an equi-join on position, so even a group
    holding a third of all rows never has to fit in one task.
    """
    rows = df.select(*keys, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    ranked = global_position(rows, [*(F.col(k).asc_nulls_first() for k in keys), F.col("_v")],
                             "_pos")
    groups = ranked.groupBy(*keys).agg(F.min("_pos").alias("_start"), F.count("*").alias("_n"))
    lo = F.col("_start") + F.call_function("div", F.col("_n") - 1, F.lit(2))
    hi = F.col("_start") + F.call_function("div", F.col("_n"), F.lit(2))
    targets = groups.select(F.explode(F.array_distinct(F.array(lo, hi))).alias("_pos"))
    picked = ranked.join(targets, "_pos")
    return picked.groupBy(*keys).agg(F.avg(F.col("_v").cast("double")).alias(name))
