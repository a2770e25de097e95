"""Approximate answers for very large histories: distinct counts, delivery
quantiles and frequent products, each in one pass with bounded memory."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.functions import fractional_days
from mercado.session import ensure_checkpoint_dir

PURCHASE = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"


def approx_persons_by_state(orders: DataFrame, buyers: DataFrame,
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct orders and persons per buyer
    state (relative standard deviation ``rsd``)."""
    rows = orders.select("order_id", "customer_id").join(
        buyers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    return (rows.groupBy("customer_state").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("orders_est"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("persons_est"))
        .orderBy(F.col("customer_state").asc_nulls_first()))


def approx_delivery_quantiles(orders: DataFrame, buyers: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Exact order counts and approximate median and 90th percentile of
    delivery days per buyer state (rank error about 1 / ``accuracy``)."""
    rows = (orders.select("order_id", "customer_id", PURCHASE, DELIVERED).distinct()
            .where(F.col(PURCHASE).isNotNull() & F.col(DELIVERED).isNotNull())
            .join(buyers.select("customer_id", "customer_state"), "customer_id")
            .withColumn("_days", fractional_days(DELIVERED, PURCHASE)))
    return (rows.groupBy("customer_state").agg(
        F.count("*").alias("orders"),
        F.percentile_approx("_days", 0.5, accuracy).alias("p50"),
        F.percentile_approx("_days", 0.9, accuracy).alias("p90"))
        .orderBy(F.col("customer_state").asc_nulls_first()))


def frequent_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines, from one pass.

    Each partition keeps a Misra-Gries summary of ``ceil(2 / share) - 1``
    counters.  A product's estimate is the sum of its counters plus the sum
    of every partition's total decrement: never below the true count and at
    most ``share * N / 2`` above it.  Products whose estimate reaches
    ``share * N`` are reported, which includes every product at or above the
    threshold and none below half of it.
    """
    k = math.ceil(2 / share) - 1

    # Defined here so that it is shipped to executors by value.
    def misra_gries(batches):
        """Mergeable Misra-Gries summary of one partition: at most ``k``
        counters that under-count by at most the total ``decrement``."""
        counters = pd.Series(dtype="int64")
        decrement = 0
        for batch in batches:
            counts = batch["item"].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                cut = int(counters.nlargest(k + 1).iloc[-1])
                decrement += cut
                counters = counters[counters > cut] - cut
        rows = [(item, int(c), decrement) for item, c in counters.items()]
        rows.append((None, 0, decrement))
        yield pd.DataFrame(rows, columns=["item", "count", "decrement"])

    ensure_checkpoint_dir(lines.sparkSession)
    # The summaries are at most k + 1 rows per partition; materialising them
    # once lets the estimate and the decrement total share one scan.
    summaries = lines.select(F.col("product_id").alias("item")).mapInPandas(
        misra_gries, "item string, count long, decrement long"
    ).checkpoint(eager=True)
    per_partition = summaries.where(F.col("item").isNull())
    total_decrement = per_partition.select(F.coalesce(F.sum("decrement"), F.lit(0))).scalar()
    n = lines.select(F.count("*")).scalar()
    est = (summaries.where(F.col("item").isNotNull()).groupBy("item")
           .agg(F.sum("count").alias("_c")))
    return (est.select(F.col("item").alias("product_id"),
                       (F.col("_c") + total_decrement).cast("long").alias("lines_est"))
            .where(F.col("lines_est") >= F.lit(share) * n)
            .orderBy(F.col("lines_est").desc(), "product_id"))
