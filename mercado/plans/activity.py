"""Active persons for any span of days, from one stored sketch per day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercado.functions import calendar_date

#: 2 ** 15 registers: an estimate is off by 0.6 % as a rule, whatever the number of persons.
SKETCH_BITS = 15


def daily_persons(orders: DataFrame, buyers: DataFrame, sales: DataFrame) -> DataFrame:
    """``day`` and ``persons``, a sketch of who bought on it, in the shop or from a
    partner.  Days without purchases have a NULL sketch.  A sketch has at most
    32 kB."""
    bought = (orders.select("customer_id", calendar_date("order_purchase_timestamp").alias("day"))
              .join(buyers.select("customer_id", "customer_unique_id"), "customer_id")
              .select("day", "customer_unique_id")
              .union(sales.select(calendar_date("sold_at"), "customer_unique_id")).filter("day IS NOT NULL"))
    sketches = bought.groupBy("day").agg(F.hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("persons"))
    days = bought.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(F.explode("days").alias("day"))
    return days.join(sketches, "day", "left")


def _union(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def active_persons(summaries: DataFrame, spans: tuple[int, ...] = (1, 7, 28, 365)) -> DataFrame:
    """Per day of ``summaries`` (see ``daily_persons``) the estimated distinct persons of
    the last ``spans`` days, in ``persons_<span>d``.

    Sketches of 2, 4, 8 and more days are each joined from two of half the length.
    Counting somebody twice changes no sketch, so two that overlap give any span."""
    blocks, rows = {1: summaries}, summaries.select("day")

    def earlier(sketches: DataFrame, days: int) -> DataFrame:
        return sketches.select(F.date_add("day", days).alias("day"), F.col("persons").alias("before"))

    def joined(sketches: DataFrame, days: int) -> DataFrame:
        return sketches.join(earlier(sketches, days), "day", "left").select("day", _union(F.col("persons"), F.col("before")).alias("persons"))

    length = 1
    while 2 * length <= max(spans):
        blocks[2 * length] = joined(blocks[length], length).checkpoint()
        length *= 2
    for span in spans:
        length = 1 << (span.bit_length() - 1)
        whole = joined(blocks[length], span - length) if span > length else blocks[length]
        count = F.coalesce(F.hll_sketch_estimate("persons"), F.lit(0)).cast("double")
        rows = rows.join(whole.select("day", count.alias(f"persons_{span}d")), "day")
    return rows
