"""Tables built for downstream use: the daily KPI table, the wide order fact
table, and the run of every core analysis into its own folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.functions import calendar_date, day_span, month_start
from mercado.plans import delivery, geography, payments, trends
from mercado.sources import Tables

PURCHASE = "order_purchase_timestamp"
MONEY = "decimal(38,2)"


def _line_totals(lines: DataFrame) -> DataFrame:
    return lines.select("order_id", "order_item_id", "price", "freight_value").distinct().groupBy("order_id").agg(
        F.count("*").alias("_items"), F.sum("price").alias("_price"),
        F.sum("freight_value").alias("_freight"))


def _paid_totals(payments_df: DataFrame) -> DataFrame:
    return payments_df.select("order_id", "payment_sequential", "payment_value").distinct().groupBy("order_id").agg(
        F.sum("payment_value").alias("_paid"), F.count("*").alias("_payment_rows"))


def daily_order_kpis(orders: DataFrame, buyers: DataFrame, lines: DataFrame,
                     payments_df: DataFrame) -> DataFrame:
    """Per purchase date: distinct orders, distinct persons, items, item
    revenue and payment value; repeated rows of every table count once.

    Lines and payments are summed per order before they meet the orders, so
    the largest tables shrink to one row per order ahead of the join.
    """
    placed = (orders.select("order_id", "customer_id", PURCHASE).distinct()
              .where(F.col(PURCHASE).isNotNull())
              .select("order_id", "customer_id", calendar_date(PURCHASE).alias("purchase_date")))
    facts = (placed.join(_line_totals(lines), "order_id", "left")
             .join(_paid_totals(payments_df), "order_id", "left")
             .join(buyers.select("customer_id", "customer_unique_id"), "customer_id", "left"))
    return (facts.groupBy("purchase_date").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_unique_id").alias("persons"),
        F.coalesce(F.sum("_items"), F.lit(0)).cast("long").alias("items"),
        F.coalesce(F.sum("_price"), F.lit(0)).cast(MONEY).alias("item_revenue"),
        F.coalesce(F.sum("_paid"), F.lit(0)).cast(MONEY).alias("paid"))
        .orderBy("purchase_date"))


def write_daily_order_kpis(kpis: DataFrame, path: str) -> DataFrame:
    """Write the KPI table partitioned by purchase year and month."""
    (kpis.withColumn("year", F.year("purchase_date")).withColumn("month", F.month("purchase_date"))
     .repartition("year", "month")
     .write.mode("overwrite").partitionBy("year", "month").parquet(path))
    return (kpis.sparkSession.read.parquet(path)
            .select("purchase_date", "orders", "persons", "items", "item_revenue", "paid")
            .orderBy("purchase_date"))


def order_fact_table(orders: DataFrame, buyers: DataFrame, lines: DataFrame,
                     payments_df: DataFrame, reviews: DataFrame) -> DataFrame:
    """One wide row per distinct order: buyer state, line, payment, review and
    delivery facts, and the purchase month it is partitioned by."""
    scores = (reviews.select("review_id", "order_id", "review_score").distinct()
              .groupBy("order_id").agg(F.avg("review_score").cast("double").alias("review_score")))
    delivered = F.col("order_delivered_customer_date")
    base = orders.distinct()
    facts = (base.join(buyers.select("customer_id", "customer_state"), "customer_id", "left")
             .join(_line_totals(lines), "order_id", "left")
             .join(_paid_totals(payments_df), "order_id", "left")
             .join(scores, "order_id", "left"))
    return facts.select(
        "order_id", "order_status", "customer_state",
        month_start(PURCHASE).alias("purchase_month"),
        F.coalesce("_items", F.lit(0)).cast("long").alias("item_count"),
        F.col("_price").cast(MONEY).alias("items_price"),
        F.col("_freight").cast(MONEY).alias("items_freight"),
        F.col("_paid").cast(MONEY).alias("payment_total"),
        F.coalesce("_payment_rows", F.lit(0)).cast("long").alias("payment_rows"),
        "review_score",
        day_span(delivered, PURCHASE).alias("delivery_days"),
        F.when(delivered.isNotNull(), delivered > F.col("order_estimated_delivery_date"))
        .alias("is_late"))


def write_order_fact_table(facts: DataFrame, path: str) -> DataFrame:
    """Write the fact table partitioned by purchase month.  Rebalancing gathers
    a month's rows in few files but splits months too large for one task."""
    facts.hint("rebalance", "purchase_month").write.mode("overwrite").partitionBy(
        "purchase_month").parquet(path)
    cols = facts.columns
    return facts.sparkSession.read.parquet(path).select(*cols)


def core_analyses(t: Tables) -> dict[str, DataFrame]:
    """The sixteen core analyses with their default parameters, by name."""
    o, b, p, lines, m, g = (t.shop_orders, t.buyers, t.order_payments, t.order_lines,
                            t.merchants, t.zip_locations)
    return {
        "order_time_range": trends.order_time_range(o),
        "geo_coverage": geography.geo_coverage(g),
        "yearly_order_growth": trends.yearly_order_growth(o),
        "monthly_seasonality": trends.monthly_seasonality(o),
        "orders_by_time_of_day": trends.orders_by_time_of_day(o),
        "state_monthly_orders": trends.state_monthly_orders(o, b),
        "customer_distribution": geography.customer_distribution(b),
        "payment_growth": payments.payment_growth(o, p),
        "state_order_value": geography.state_order_value(p, o, b, g),
        "state_freight": geography.state_freight(lines, m, g),
        "delivery_times": delivery.delivery_times(o),
        "freight_extremes": geography.freight_extremes(lines, m, g),
        "delivery_time_extremes": delivery.delivery_time_extremes(o, b),
        "delivery_vs_estimate": delivery.delivery_vs_estimate(o, b),
        "payment_type_monthly": payments.payment_type_monthly(p, o),
        "installment_distribution": payments.installment_distribution(p),
    }


def run_all_analyses(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Run every core analysis on ``folder``, write each to ``out/<name>``
    and the manifest of row counts to ``out/manifest``; returns the manifest.
    The views ``orders_per_year`` and ``monthly_orders_per_state`` are
    registered on the way.  Any failing analysis fails the run."""
    results = core_analyses(Tables(spark, folder))
    counts = []
    for name, df in results.items():
        path = os.path.join(out, name)
        df.write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    manifest_path = os.path.join(out, "manifest")
    (spark.createDataFrame(counts, "analysis_name string, row_count bigint").coalesce(1)
     .write.mode("overwrite").parquet(manifest_path))
    return spark.read.parquet(manifest_path).orderBy("analysis_name")
