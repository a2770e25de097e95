"""Payment behaviour: growth between periods, payment types over the months,
installment plans, order totals and reconciliation with the order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.functions import cents, month_start, rounded_quotient
from mercado.operators import compare_periods, global_position, period_change, top_n
from mercado.operators.shares import total_of_groups

PURCHASE = "order_purchase_timestamp"


def _paired_in_months(orders: DataFrame, payments: DataFrame, years, first_month: int,
                      last_month: int) -> DataFrame:
    ts = F.col(PURCHASE)
    lo = F.lit(dt.datetime(min(years), first_month, 1)).cast("timestamp_ntz")
    hi = F.lit(dt.datetime(max(years) + 1, 1, 1)).cast("timestamp_ntz")
    kept = orders.where((ts >= lo) & (ts < hi) & F.year(ts).isin(list(years))
                        & F.month(ts).between(first_month, last_month))
    return (kept.select("order_id", "customer_id", F.year(ts).alias("_year"))
            .join(payments.select("order_id", "payment_value"), "order_id"))


def payment_growth(orders: DataFrame, payments: DataFrame, base_year: int = 2017,
                   year: int = 2018, months: tuple[int, int] = (1, 8)) -> DataFrame:
    """Payment value in the given months of ``year`` against the same months
    of ``base_year``, and the percent increase; one row.  The total columns
    are named after the years."""
    pairs = _paired_in_months(orders, payments, (base_year, year), *months)
    return compare_periods(pairs, "payment_value", "_year", base_year, year,
                           base_name=f"total_{base_year}", current_name=f"total_{year}",
                           change_name="percentage_increase")


def state_payment_growth(orders: DataFrame, payments: DataFrame, buyers: DataFrame,
                         base_year: int = 2017, year: int = 2018,
                         months: tuple[int, int] = (1, 8)) -> DataFrame:
    """``payment_growth`` per buyer state as stored."""
    pairs = (_paired_in_months(orders, payments, (base_year, year), *months)
             .join(buyers.select("customer_id", F.col("customer_state").alias("state")),
                   "customer_id"))
    out = compare_periods(pairs, "payment_value", "_year", base_year, year,
                          base_name="total_base", current_name="total_current",
                          change_name="increase", group_by=["state"])
    return (out.select("state", "total_base", "total_current", "increase")
            .orderBy(F.col("state").asc_nulls_first()))


def payment_type_monthly(payments: DataFrame, orders: DataFrame, n: int | None = 20,
                         by_year: bool = False) -> DataFrame:
    """Joined payment rows per payment type and purchase month with the
    previous present month's count in that type.  Months are pooled calendar
    months 1-12, or with ``by_year`` the first day of each year-month; the
    first ``n`` rows by type and month."""
    period = "month" if by_year else "months"
    expr = month_start(PURCHASE) if by_year else F.month(PURCHASE).cast("long")
    joined = payments.select("order_id", "payment_type").join(
        orders.select("order_id", expr.alias(period)), "order_id")
    counts = joined.groupBy("payment_type", period).agg(F.count("*").alias("total_orders"))
    order = F.col(period).asc_nulls_first()
    out = period_change(counts, "total_orders", order, "payment_type",
                        prev_name="prev_month_order_count", change_name=None)
    return top_n(out, [F.col("payment_type").asc_nulls_first(), order], n)


def installment_distribution(payments: DataFrame, n: int | None = 10,
                             distinct_orders: bool = False) -> DataFrame:
    """Payment rows (or with ``distinct_orders`` distinct orders) per number
    of installments; the ``n`` most common values."""
    count = F.count_distinct("order_id") if distinct_orders else F.count("*")
    counts = payments.groupBy("payment_installments").agg(count.alias("order_count"))
    return top_n(counts, [F.col("order_count").desc(),
                          F.col("payment_installments").asc_nulls_first()], n)


def payment_type_share(payments: DataFrame) -> DataFrame:
    """Rows and value per payment type and its percent of all payment value."""
    per_type = payments.groupBy("payment_type").agg(
        F.count("*").alias("payments"),
        F.sum("payment_value").cast("decimal(38,2)").alias("total_value"))
    return (per_type.withColumn("value_share", rounded_quotient(
                cents("total_value"), total_of_groups(cents("total_value")), 2, 100))
            .orderBy(F.col("total_value").desc_nulls_last(),
                     F.col("payment_type").asc_nulls_first()))


# Payment value bands as (lower bound, label); the lower bound is included.
VALUE_BANDS = ((0, "<50"), (50, "50-100"), (100, "100-200"), (200, "200-500"),
               (500, "500-1000"), (1000, ">=1000"))


def installments_by_value_band(payments: DataFrame, payment_type: str = "credit_card",
                               long_plan: int = 10) -> DataFrame:
    """Per payment value band of distinct card payments: rows, mean
    installments, share of plans with ``long_plan`` or more installments, and
    value."""
    rows = payments.distinct().where(F.col("payment_type") == payment_type)
    v = F.col("payment_value")
    band = F.when(v < VALUE_BANDS[1][0], VALUE_BANDS[0][1])
    for (lower, label), (upper, _) in zip(VALUE_BANDS[1:-1], VALUE_BANDS[2:]):
        band = band.when(v < upper, label)
    band = band.otherwise(VALUE_BANDS[-1][1])
    return (rows.groupBy(band.alias("band")).agg(
        F.count("*").alias("payments"),
        F.avg("payment_installments").cast("double").alias("avg_installments"),
        F.avg((F.col("payment_installments") >= long_plan).cast("int")).alias("long_share"),
        F.sum("payment_value").cast("decimal(38,2)").alias("value"))
        .orderBy("band"))


# Nearest-rank percentiles reported, in percent.
PERCENTILES = (50, 90, 99)


def order_value_percentiles(payments: DataFrame) -> DataFrame:
    """Exact nearest-rank percentiles and the mean of the paid total per
    order, over all orders and per payment type of the order's first payment.

    The totals are ranked with a distributed global sort, so no group's
    values are ever gathered into one task.
    """
    distinct_rows = payments.select("order_id", "payment_sequential", "payment_type",
                                    "payment_value").distinct()
    totals = distinct_rows.groupBy("order_id").agg(
        F.sum("payment_value").alias("order_total"))
    first_types = (distinct_rows.where(F.col("payment_sequential") == 1)
                   .select("order_id", F.col("payment_type").alias("group")).distinct())
    grouped = (totals.withColumn("group", F.lit("all"))
               .unionByName(totals.join(first_types, "order_id")))
    sizes = grouped.groupBy("group").agg(F.count("*").alias("orders"),
                                         F.avg(F.col("order_total").cast("double")).alias("mean"))
    ranked = global_position(grouped, [F.col("group").asc_nulls_first(),
                                       F.col("order_total").asc(), F.col("order_id").asc()])
    starts = ranked.groupBy("group").agg(F.min("position").alias("_start"))
    within = (ranked.join(F.broadcast(starts), "group")
              .withColumn("rank", F.col("position") - F.col("_start") + 1)
              .join(F.broadcast(sizes.select("group", "orders")), "group"))
    picks = []
    for p in PERCENTILES:
        target = F.call_function("div", F.col("orders") * p + 99, F.lit(100))
        picks.append(F.max(F.when(F.col("rank") == target, F.col("order_total")))
                     .cast("decimal(38,2)").alias(f"p{p}"))
    values = within.groupBy("group").agg(*picks)
    return (sizes.join(values, "group")
            .select("group", "orders", *[f"p{p}" for p in PERCENTILES], "mean")
            .orderBy("group"))


def payment_reconciliation(payments: DataFrame, lines: DataFrame,
                           tolerance: str = "0.01") -> DataFrame:
    """Orders whose paid total and billed total (price plus freight, NULL
    freight as 0) differ by more than ``tolerance`` or lack one side."""
    paid = payments.select("order_id", "payment_sequential", "payment_value").distinct().groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(38,2)").alias("paid"))
    billed = lines.select("order_id", "order_item_id", "price", "freight_value").distinct().groupBy("order_id").agg(
        F.sum(F.col("price") + F.coalesce("freight_value", F.lit(0))).cast("decimal(38,2)")
        .alias("billed"))
    both = paid.join(billed, "order_id", "full_outer")
    diff = (F.col("paid") - F.col("billed")).cast("decimal(38,2)")
    kind = (F.when(F.col("paid").isNull(), "no_payment")
            .when(F.col("billed").isNull(), "no_lines")
            .when(diff > 0, "overpaid").otherwise("underpaid"))
    return (both.withColumn("difference", diff)
            .where(F.col("paid").isNull() | F.col("billed").isNull()
                   | (F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(38,2)")))
            .withColumn("kind", kind)
            .select("order_id", "paid", "billed", "difference", "kind")
            .orderBy("order_id"))
