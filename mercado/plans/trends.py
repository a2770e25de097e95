"""Order volume over time: range of the data, yearly growth, monthly
seasonality, time of day, per-state monthly orders and daily series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercado.functions import calendar_date, month_diff, month_name, month_start, rounded_quotient
from mercado.operators import period_change, running_total, share_of_total
from mercado.sources.tables import register_view

PURCHASE = "order_purchase_timestamp"

# Hour bands of the purchase time, as (first hour, last hour, name); any other
# hour, and a missing time, is night.
TIME_OF_DAY_BANDS = ((0, 6, "dawn"), (7, 12, "morning"), (13, 18, "afternoon"))


def _year_window(years: Sequence[int]):
    """Purchase-time range enclosing ``years``; unlike ``year(ts) IN (...)``
    a range on the raw column reaches the Parquet scan as a pushed filter."""
    lo = dt.datetime(min(years), 1, 1)
    hi = dt.datetime(max(years) + 1, 1, 1)
    ts = F.col(PURCHASE)
    return (ts >= F.lit(lo).cast("timestamp_ntz")) & (ts < F.lit(hi).cast("timestamp_ntz"))


def order_time_range(orders: DataFrame) -> DataFrame:
    """Latest and earliest purchase and the calendar month boundaries between
    them; one row, all NULL on empty input."""
    span = orders.agg(F.max(PURCHASE).alias("recent_purchase"),
                      F.min(PURCHASE).alias("first_purchase"))
    return span.withColumn("total_months_of_data",
                           month_diff("recent_purchase", "first_purchase"))


def orders_per_year(orders: DataFrame, years: Sequence[int] = (2016, 2017, 2018)) -> DataFrame:
    """Order rows per listed purchase year: ``years, total_orders``."""
    year = F.year(PURCHASE).cast("long")
    return (orders.where(_year_window(years) & year.isin(list(years)))
            .groupBy(year.alias("years"))
            .agg(F.count("order_id").alias("total_orders")))


def yearly_order_growth(orders: DataFrame, years: Sequence[int] = (2016, 2017, 2018),
                        base: str = "current", growth_name: str = "year_on_year_order_volume_growth",
                        view: str | None = "orders_per_year") -> DataFrame:
    """Orders per listed year, the previous present year's count and the
    growth on it.  ``base='current'`` divides by the current year, as the
    original analysis does; ``base='previous'`` is the usual growth rate.
    With ``view`` the yearly counts are registered under that name first."""
    per_year = orders_per_year(orders, years)
    if view:
        per_year = register_view(per_year, view)
    out = period_change(per_year, "total_orders", "years", base=base,
                        prev_name="prev_year_orders", change_name=growth_name)
    return out.orderBy("years")


def monthly_seasonality(orders: DataFrame) -> DataFrame:
    """Orders per calendar month pooled over all years, with the month's name,
    the previous present month's count and the growth on it."""
    ts = F.col(PURCHASE)
    counts = (orders.groupBy(F.month(ts).cast("long").alias("month_num"),
                             month_name(ts).alias("month_name"))
              .agg(F.count("order_id").alias("total_orders")))
    out = period_change(counts, "total_orders", "month_num", prev_name="prev_month_order_count",
                        change_name="growth_rate")
    return out.orderBy(F.col("month_num").asc_nulls_first())


def time_of_day(ts) -> F.Column:
    """Band name of a timestamp's hour; a NULL time is night."""
    hour = F.hour(ts)
    expr = None
    for lo, hi, name in TIME_OF_DAY_BANDS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("night")


def orders_by_time_of_day(orders: DataFrame) -> DataFrame:
    """Orders per time-of-day band of the purchase hour and each band's
    percent of all orders."""
    counts = (orders.groupBy(time_of_day(F.col(PURCHASE)).alias("time_of_the_day"))
              .agg(F.count("order_id").alias("total_orders")))
    shared = share_of_total(counts, "total_orders", "percentage_contribution")
    return (shared.select("total_orders", "time_of_the_day", "percentage_contribution")
            .orderBy(F.col("total_orders").desc(), "time_of_the_day"))


def _state_period_orders(orders: DataFrame, buyers: DataFrame, period) -> DataFrame:
    joined = orders.join(buyers, "customer_id", "left")
    return (joined.groupBy(F.col("customer_state").alias("state"), period)
            .agg(F.count("order_id").alias("total_orders")))


def state_monthly_orders(orders: DataFrame, buyers: DataFrame, by_year: bool = False,
                         view: str | None = "monthly_orders_per_state") -> DataFrame:
    """Orders per buyer state (as stored; NULL without a buyer) and month,
    with a running total and the percent change on the state's previous
    present month.  Months are pooled calendar months 1-12, or with
    ``by_year`` the first day of each calendar year-month.  With ``view`` the
    result is registered under that name and read back."""
    period = "month" if by_year else "months"
    expr = (month_start(PURCHASE) if by_year else F.month(PURCHASE).cast("long")).alias(period)
    counts = _state_period_orders(orders, buyers, expr)
    order = F.col(period).asc_nulls_first()
    out = running_total(counts, "total_orders", order, "state", "no_of_orders")
    out = period_change(out, "total_orders", order, "state", prev_name="_prev",
                        change_name="monthly_prcnt_change").drop("_prev")
    out = out.select("state", period, "total_orders",
                     F.col("no_of_orders").cast("long").alias("no_of_orders"),
                     "monthly_prcnt_change")
    if view:
        out = register_view(out, view)
    return out.orderBy(F.col("state").asc_nulls_first(), order)


def monthly_order_growth(orders: DataFrame) -> DataFrame:
    """Orders per calendar year-month from the first to the last month with
    orders, empty months included as 0, with growth on the previous month."""
    counts = (orders.where(F.col(PURCHASE).isNotNull())
              .groupBy(month_start(PURCHASE).alias("month"))
              .agg(F.count("*").alias("orders")))
    bounds = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH")))
                             .alias("month"))
    filled = (calendar.join(counts, "month", "left")
              .select("month", F.coalesce("orders", F.lit(0)).cast("long").alias("orders")))
    out = period_change(filled, "orders", "month", prev_name="prev_orders", change_name="growth")
    return out.orderBy("month")


def daily_running_orders(orders: DataFrame) -> DataFrame:
    """Orders per purchase date with running totals over all dates and
    within each calendar year."""
    counts = (orders.where(F.col(PURCHASE).isNotNull())
              .groupBy(calendar_date(PURCHASE).alias("purchase_date"))
              .agg(F.count("*").alias("orders")))
    out = running_total(counts, "orders", "purchase_date", name="running_total")
    out = running_total(out, "orders", "purchase_date", F.year("purchase_date"), "year_to_date")
    return (out.select("purchase_date", "orders",
                       F.col("running_total").cast("long").alias("running_total"),
                       F.col("year_to_date").cast("long").alias("year_to_date"))
            .orderBy("purchase_date"))


def weekday_hour_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders on a grid of purchase weekday (1 = Monday) by hour."""
    timed = orders.where(F.col(PURCHASE).isNotNull()).select("order_id", PURCHASE)
    weekday = ((F.dayofweek(PURCHASE) + 5) % 7 + 1).cast("int")
    counts = (timed.groupBy(weekday.alias("weekday"), F.hour(PURCHASE).cast("int").alias("hour"))
              .agg(F.count_distinct("order_id").alias("orders")))
    return share_of_total(counts, "orders").orderBy("weekday", "hour")


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Distinct orders per purchase month and status with each status's share
    of the month."""
    timed = orders.where(F.col(PURCHASE).isNotNull())
    counts = (timed.groupBy(month_start(PURCHASE).alias("month"), "order_status")
              .agg(F.count_distinct("order_id").alias("orders")))
    monthly = (timed.groupBy(month_start(PURCHASE).alias("month"))
               .agg(F.count_distinct("order_id").alias("_month_orders")))
    return (counts.join(monthly, "month")
            .withColumn("share", rounded_quotient("orders", "_month_orders", 2, 100))
            .drop("_month_orders")
            .orderBy("month", F.col("order_status").asc_nulls_first()))


def peak_sale_days(orders: DataFrame, payments: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` purchase dates with most distinct orders, their payment value
    and their ratio to the median daily order count."""
    timed = (orders.where(F.col(PURCHASE).isNotNull())
             .select("order_id", calendar_date(PURCHASE).alias("purchase_date")).distinct())
    paid = (payments.select("order_id", "payment_sequential", "payment_value").distinct().groupBy("order_id")
            .agg(F.sum("payment_value").alias("_paid")))
    # An order id seen on two dates belongs to both; its payments count on each.
    daily = (timed.join(paid, "order_id", "left").groupBy("purchase_date")
             .agg(F.count("order_id").alias("orders"),
                  F.coalesce(F.sum("_paid"), F.lit(0)).cast("decimal(38,2)").alias("paid")))
    median = daily.select(F.median("orders")).scalar()
    top = daily.orderBy(F.col("orders").desc(), "purchase_date").limit(n)
    w = Window.orderBy(F.col("orders").desc(), "purchase_date")
    return (top.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("ratio_to_median", F.col("orders") / median)
            .select("rank", "purchase_date", "orders", "paid", "ratio_to_median")
            .orderBy("rank"))
