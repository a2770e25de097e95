"""Delivery performance: days taken against the estimate, per order, per
state and per seller-to-buyer route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.functions import day_span, month_start, rounded_quotient, span_seconds, upper_trim
from mercado.operators import great_circle_km, top_and_bottom, top_n, zip_centres

PURCHASE = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
ESTIMATED = "order_estimated_delivery_date"
APPROVED = "order_approved_at"
CARRIER = "order_delivered_carrier_date"

# Whole days ahead of the estimate above 0 are early, below 0 late, else on time.
EARLY, LATE, ON_TIME = "Early Delivery", "Late Delivery", "On Time"


def delivery_times(orders: DataFrame, n: int | None = None) -> DataFrame:
    """Per delivered order row: the three calendar dates, whole days taken,
    days estimated, days ahead of the estimate and a delivery status.  With
    ``n`` only the first ``n`` orders by id are kept."""
    diff = day_span(ESTIMATED, DELIVERED)
    out = orders.where(F.col(DELIVERED).isNotNull()).select(
        "order_id",
        F.to_date(PURCHASE).alias("purchase_date"),
        F.to_date(ESTIMATED).alias("estimated_date"),
        F.to_date(DELIVERED).alias("delivered_date"),
        day_span(DELIVERED, PURCHASE).alias("actual_time"),
        day_span(ESTIMATED, PURCHASE).alias("estimated_time"),
        diff.alias("diff_estimated_delivery"),
        F.when(diff > 0, EARLY).when(diff < 0, LATE).otherwise(ON_TIME).alias("delivery_status"),
    )
    return out if n is None else out.orderBy("order_id").limit(n)


def monthly_delivery_performance(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders, how many arrived after the
    estimated date, that share, and the mean whole days ahead of the
    estimate (negative when late).  Repeated order rows count once; orders
    without a purchase time or a delivery date are left out."""
    # Copies of an order are equal rows, so deduping the few columns used
    # leaves one row per order and the scan reads only those columns.
    delivered = (orders.select("order_id", PURCHASE, DELIVERED, ESTIMATED).distinct()
                 .where(F.col(PURCHASE).isNotNull() & F.col(DELIVERED).isNotNull()))
    is_late = F.col(DELIVERED) > F.col(ESTIMATED)
    per_month = delivered.groupBy(month_start(PURCHASE).alias("month")).agg(
        F.count("*").alias("delivered_orders"),
        F.count(F.when(is_late, 1)).alias("late_orders"),
        F.avg(day_span(ESTIMATED, DELIVERED)).cast("double").alias("avg_days_ahead"))
    return (per_month.select("month", "delivered_orders", "late_orders",
                             (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"),
                             "avg_days_ahead")
            .orderBy("month"))


def _delivered_by_state(orders: DataFrame, buyers: DataFrame, days) -> DataFrame:
    delivered = orders.where(F.col(DELIVERED).isNotNull()).select(days.alias("_days"), "customer_id")
    joined = delivered.join(buyers.select("customer_id", "customer_state"), "customer_id")
    return joined.groupBy(F.col("customer_state").alias("states")).agg(
        F.sum("_days").alias("_sum"), F.count("_days").alias("_n"))


def delivery_time_extremes(orders: DataFrame, buyers: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` buyer states with the highest and the ``n`` with the lowest
    mean whole days from purchase to delivery (2 places)."""
    means = _delivered_by_state(orders, buyers, day_span(DELIVERED, PURCHASE)).select(
        "states", rounded_quotient("_sum", "_n", 2).alias("avg_delivery_time"))
    both = top_and_bottom(means, "avg_delivery_time", n, ["states"], "category")
    return both.orderBy(F.col("category").desc(), F.col("avg_delivery_time").desc_nulls_last(),
                        "states")


def _days_ahead(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    return _delivered_by_state(orders, buyers, day_span(ESTIMATED, DELIVERED)).select(
        "states", rounded_quotient("_sum", "_n", 2).alias("avg_days_ahead_of_estimate"))


def delivery_vs_estimate(orders: DataFrame, buyers: DataFrame, n: int | None = 5,
                         fastest: bool = False) -> DataFrame:
    """Mean whole days between estimated and actual delivery per buyer state;
    the ``n`` states least ahead of the estimate, or with ``fastest`` the
    ``n`` furthest ahead."""
    metric = F.col("avg_days_ahead_of_estimate")
    first = metric.desc_nulls_last() if fastest else metric.asc_nulls_first()
    return top_n(_days_ahead(orders, buyers), [first, F.col("states").asc()], n)


def fastest_delivery_states(orders: DataFrame, buyers: DataFrame, n: int | None = 5) -> DataFrame:
    """The ``n`` buyer states whose deliveries arrive furthest ahead of the
    estimate."""
    return delivery_vs_estimate(orders, buyers, n, fastest=True)


def _mean_span(later: str, earlier: str, unit_seconds: int):
    return (F.avg(span_seconds(later, earlier)) / unit_seconds).cast("double")


def delivery_leg_times(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per buyer state, mean approval hours, handover-to-carrier days and
    last-mile days of distinct delivered orders; negative legs are kept."""
    delivered = (orders.select("order_id", "customer_id", "order_status", PURCHASE, APPROVED,
                               CARRIER, DELIVERED).distinct()
                 .where((F.col("order_status") == "delivered") & F.col(DELIVERED).isNotNull()))
    joined = delivered.join(buyers.select("customer_id", "customer_state"), "customer_id")
    return (joined.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        _mean_span(APPROVED, PURCHASE, 3600).alias("approval_hours"),
        _mean_span(CARRIER, APPROVED, 86400).alias("carrier_days"),
        _mean_span(DELIVERED, CARRIER, 86400).alias("last_mile_days"))
        .orderBy(F.col("customer_state").asc_nulls_first()))


def _seller_order_pairs(lines: DataFrame) -> DataFrame:
    return lines.select("order_id", "seller_id").distinct()


def seller_state_late_share(lines: DataFrame, merchants: DataFrame,
                            orders: DataFrame) -> DataFrame:
    """Per seller state (trimmed, upper-cased): delivered orders, how many
    arrived after the estimated date, that share, and mean days late."""
    delivered = (orders.select("order_id", DELIVERED, ESTIMATED).distinct()
                 .where(F.col(DELIVERED).isNotNull()))
    rows = (_seller_order_pairs(lines)
            .join(merchants.select("seller_id", upper_trim("seller_state").alias("state")),
                  "seller_id")
            .join(delivered, "order_id")
            .select("state", "order_id", DELIVERED, ESTIMATED).distinct())
    is_late = F.col(DELIVERED) > F.col(ESTIMATED)
    out = rows.groupBy("state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct(F.when(is_late, F.col("order_id"))).alias("late"),
        (F.avg(F.when(is_late, span_seconds(DELIVERED, ESTIMATED))) / 86400)
        .cast("double").alias("avg_days_late"))
    return (out.select("state", "orders", "late",
                       (F.col("late") / F.col("orders")).alias("late_share"), "avg_days_late")
            .orderBy(F.col("state").asc_nulls_first()))


def _route_pairs(lines: DataFrame, merchants: DataFrame, orders: DataFrame,
                 buyers: DataFrame, seller_cols, buyer_cols) -> DataFrame:
    return (_seller_order_pairs(lines)
            .join(merchants.select("seller_id", *seller_cols), "seller_id")
            .join(orders.select("order_id", "customer_id", PURCHASE, DELIVERED).distinct(),
                  "order_id")
            .join(buyers.select("customer_id", *buyer_cols), "customer_id"))


def cross_state_flows(lines: DataFrame, merchants: DataFrame, orders: DataFrame,
                      buyers: DataFrame) -> DataFrame:
    """Orders and mean whole delivery days for every (seller state, buyer
    state) pair, states as stored."""
    pairs = _route_pairs(lines, merchants, orders, buyers, ["seller_state"], ["customer_state"])
    return (pairs.groupBy("seller_state", "customer_state").agg(
        F.count_distinct("order_id").alias("orders"),
        F.avg(day_span(DELIVERED, PURCHASE)).alias("avg_delivery_days"))
        .orderBy(F.col("seller_state").asc_nulls_first(),
                 F.col("customer_state").asc_nulls_first()))


# Straight-line distance bands in km as (lower bound, label); the lower bound
# is included.
DISTANCE_BANDS = ((0, "0-50"), (50, "50-200"), (200, "200-500"), (500, "500-1000"),
                  (1000, "1000+"))


def distance_delivery_bands(lines: DataFrame, merchants: DataFrame, orders: DataFrame,
                            buyers: DataFrame, geo: DataFrame) -> DataFrame:
    """Whole delivery days by great-circle distance between the seller's and
    the buyer's zip centres."""
    centres = zip_centres(geo)
    sc = centres.select(F.col("zip").alias("seller_zip_code_prefix"),
                        F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    bc = centres.select(F.col("zip").alias("customer_zip_code_prefix"),
                        F.col("lat").alias("b_lat"), F.col("lng").alias("b_lng"))
    pairs = (_route_pairs(lines, merchants, orders, buyers, ["seller_zip_code_prefix"],
                          ["customer_zip_code_prefix"])
             .where(F.col(PURCHASE).isNotNull() & F.col(DELIVERED).isNotNull())
             .join(sc, "seller_zip_code_prefix").join(bc, "customer_zip_code_prefix"))
    km = great_circle_km(F.col("s_lat"), F.col("s_lng"), F.col("b_lat"), F.col("b_lng"))
    band = None
    for lower, label in reversed(DISTANCE_BANDS):
        band = F.when(F.col("km") >= lower, label) if band is None else band.when(
            F.col("km") >= lower, label)
    return (pairs.withColumn("km", km).groupBy(band.alias("distance_band")).agg(
        F.count("*").alias("pairs"),
        F.avg(day_span(DELIVERED, PURCHASE)).alias("avg_delivery_days"),
        F.avg("km").alias("avg_km"))
        .orderBy("avg_km"))
