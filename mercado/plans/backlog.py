"""Orders on their way, counted from the days on which they start and end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercado.functions import calendar_date, upper_trim


def orders_under_way(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Per buyer state and day: orders bought but not delivered, and those of them past
    their estimated date.  Canceled and unavailable orders are left out.

    An order is two events, one when it starts to count and one when it stops.  Events
    are summed per state and day, and running totals over the days give the counts, so
    no order is repeated for every day that it takes."""
    known = (orders.filter("order_purchase_timestamp IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')")
             .select("order_id", "customer_id", calendar_date("order_purchase_timestamp").alias("start"),
                     calendar_date("order_delivered_customer_date").alias("end"),
                     calendar_date("order_estimated_delivery_date").alias("due")).distinct()
             .join(buyers.select("customer_id", upper_trim("customer_state").alias("state")), "customer_id", "left"))
    late = F.greatest("start", F.date_add("due", 1))
    under_way = F.col("end").isNull() | (F.col("end") > F.col("start"))
    overdue = F.col("due").isNotNull() & (F.col("end").isNull() | (F.col("end") > late))
    event = lambda day, orders, overdue: F.struct(
        day.alias("day"), F.lit(orders).alias("orders"), F.lit(overdue).alias("overdue"))
    events = known.filter(under_way).select("state", F.inline(F.filter(F.array(
        event(F.col("start"), 1, 0), event(F.col("end"), -1, 0),
        event(F.when(overdue, late), 0, 1), event(F.when(overdue, F.col("end")), 0, -1)), lambda e: e["day"].isNotNull())))

    # All days between the first and the last purchase, for every state.
    span = known.agg(F.min("start").alias("first"), F.max("start").alias("last"))
    days = (known.select("state").distinct()
            .withColumn("span", span.select(F.struct("first", "last")).scalar())
            .select("state", F.explode(F.sequence("span.first", "span.last")).alias("day"), F.lit(0).alias("orders"),
                    F.lit(0).alias("overdue")))
    so_far = Window.partitionBy("state").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.union(events).groupBy("state", "day").agg(F.sum("orders").alias("orders"), F.sum("overdue").alias("overdue"))
            .select("state", "day", F.sum("orders").over(so_far).alias("orders"), F.sum("overdue").over(so_far).alias("overdue"))
            .filter(F.col("day") <= span.select("last").scalar()))
