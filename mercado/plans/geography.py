"""Where buyers, revenue and freight are: location coverage, customers per
state, payment value and freight per location state of a zip."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.functions import cents, rounded_quotient, upper_trim
from mercado.operators import (
    geo_rollup,
    majority_state,
    share_of_total,
    top_and_bottom,
    top_n,
    zip_state_weights,
)
from mercado.operators.geo import STATE, ZIP


def geo_coverage(geo: DataFrame) -> DataFrame:
    """Exact counts of distinct city names and states in the location records,
    compared as stored."""
    return geo.agg(F.count_distinct("geolocation_city").alias("no_of_cities"),
                   F.count_distinct(STATE).alias("no_of_state"))


def ordering_customer_geo_coverage(orders: DataFrame, buyers: DataFrame,
                                   geo: DataFrame) -> DataFrame:
    """Distinct location cities and states of the zips of buyers who ordered."""
    ordering = buyers.join(orders.select("customer_id"), "customer_id", "left_semi")
    zips = ordering.select(F.col("customer_zip_code_prefix").alias("_zip")).distinct()
    reached = geo.join(zips, geo[ZIP] == zips["_zip"], "left_semi")
    return geo_coverage(reached)


def customer_distribution(buyers: DataFrame, n: int | None = 10) -> DataFrame:
    """Customer ids per state as stored and each state's percent of all ids,
    taken before keeping the ``n`` largest states."""
    counts = buyers.groupBy("customer_state").agg(F.count("customer_id").alias("total_customers"))
    shared = share_of_total(counts, "total_customers", "customer_distribution_statewise")
    return top_n(shared, [F.col("total_customers").desc(),
                          F.col("customer_state").asc_nulls_first()], n)


def _rounded_money(rollup: DataFrame, id_name: str, total_name: str, mean_name: str,
                   places: int = 0) -> DataFrame:
    return rollup.select(
        F.col("state").alias("states"),
        F.col("ids").alias(id_name),
        rounded_quotient(cents("total"), F.lit(100), places).alias(total_name),
        rounded_quotient(cents("total"), F.col("value_rows") * 100, places).alias(mean_name),
    )


def _buyer_payments(payments: DataFrame, orders: DataFrame, buyers: DataFrame) -> DataFrame:
    return (payments.select("order_id", "payment_value")
            .join(orders.select("order_id", "customer_id"), "order_id")
            .join(buyers.select("customer_id", "customer_zip_code_prefix"), "customer_id"))


def state_order_value(payments: DataFrame, orders: DataFrame, buyers: DataFrame,
                      geo: DataFrame, n: int | None = 10) -> DataFrame:
    """Per location state of the buyer's zip: distinct orders, total and mean
    payment value (0 places), as if every location record of the zip were
    joined; the ``n`` states with the largest rounded total."""
    facts = _buyer_payments(payments, orders, buyers)
    rollup = geo_rollup(facts, zip_state_weights(geo), "customer_zip_code_prefix",
                        "payment_value", "order_id")
    out = _rounded_money(rollup, "orders", "total_order_price", "avg_order_price")
    return top_n(out, [F.col("total_order_price").desc_nulls_last(), F.col("states").asc()], n)


def state_order_value_deduped(payments: DataFrame, orders: DataFrame, buyers: DataFrame,
                              geo: DataFrame) -> DataFrame:
    """As ``state_order_value`` but each zip counts once, in the state held by
    most of its location records (ties by the smaller code); all states."""
    facts = _buyer_payments(payments, orders, buyers)
    one_state = majority_state(geo).withColumn("weight", F.lit(1).cast("long"))
    rollup = geo_rollup(facts, one_state, "customer_zip_code_prefix", "payment_value", "order_id")
    out = _rounded_money(rollup, "orders", "total_order_price", "avg_order_price")
    return out.orderBy(F.col("total_order_price").desc_nulls_last(), F.col("states").asc())


def state_order_value_per_order(payments: DataFrame, orders: DataFrame,
                                buyers: DataFrame) -> DataFrame:
    """Revenue per buyer state (trimmed, upper-cased) with the mean per
    distinct order; repeated rows count once."""
    order_value = (payments.select("order_id", "payment_sequential", "payment_value").distinct()
                   .groupBy("order_id").agg(F.sum("payment_value").alias("value")))
    placed = orders.select("order_id", "customer_id").distinct()
    joined = (placed.join(order_value, "order_id")
              .join(buyers.select("customer_id", upper_trim("customer_state").alias("state")),
                    "customer_id"))
    per_state = joined.groupBy("state").agg(F.count("order_id").alias("orders"),
                                            F.sum("value").alias("_revenue"))
    return (per_state.select(
        "state", "orders",
        rounded_quotient(cents("_revenue"), F.lit(100), 2).alias("revenue"),
        rounded_quotient(cents("_revenue"), F.col("orders") * 100, 2).alias("avg_order_value"))
        .orderBy(F.col("revenue").desc_nulls_last(), "state"))


def _seller_freight(lines: DataFrame, merchants: DataFrame, geo: DataFrame) -> DataFrame:
    facts = (lines.select("order_id", "seller_id", "freight_value")
             .join(merchants.select("seller_id", "seller_zip_code_prefix"), "seller_id"))
    return geo_rollup(facts, zip_state_weights(geo), "seller_zip_code_prefix",
                      "freight_value", "order_id")


def state_freight(lines: DataFrame, merchants: DataFrame, geo: DataFrame,
                  n: int | None = 10) -> DataFrame:
    """Per location state of the seller's zip: distinct orders, total and mean
    freight (0 places); the ``n`` states with most orders."""
    out = _rounded_money(_seller_freight(lines, merchants, geo), "no_of_orders",
                         "total_freight_value", "avg_freight_value")
    return top_n(out, [F.col("no_of_orders").desc(), F.col("states").asc()], n)


def freight_extremes(lines: DataFrame, merchants: DataFrame, geo: DataFrame,
                     n: int = 5) -> DataFrame:
    """The ``n`` seller location states with the highest and the ``n`` with
    the lowest mean freight (2 places), tagged Highest and Lowest."""
    rollup = _seller_freight(lines, merchants, geo)
    means = rollup.select(
        F.col("state").alias("states"),
        rounded_quotient(cents("total"), F.col("value_rows") * 100, 2).alias("avg_freight_value"))
    return top_and_bottom(means, "avg_freight_value", n, ["states"], "category")
