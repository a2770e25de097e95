"""Matching arriving orders with arriving payments, whichever comes first.

Spark's state store holds what is known of each order.  A batch writes only the
orders that it changed, in a folder for each purchase date.  Once enough time has
passed since a date, its unpaid orders are reported from that folder alone.
Everything a batch writes is named for it, so running it again changes nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DecimalType, LongType, StringType, StructField, StructType, TimestampNTZType

from mercado.functions import calendar_date
from mercado.sources import fs
from mercado.sources.upsert import PartedLog
from mercado.streaming.sources import read_stream, run_to_end

MONEY = "decimal(38,2)"
CHANGES = StructType([
    StructField("order_id", StringType()), StructField("known", BooleanType()), StructField("purchased_at", TimestampNTZType()),
    StructField("payments", LongType()), StructField("paid", DecimalType(38, 2)), StructField("number", LongType())])


def _events(orders: DataFrame, payments: DataFrame) -> DataFrame:
    payment = F.struct("payment_sequential", "payment_value")
    return (orders.select("order_id", F.lit(True).alias("known"), F.col("order_purchase_timestamp").alias("purchased_at"),
                          F.lit(None).cast("struct<payment_sequential:bigint,payment_value:decimal(18,2)>").alias("payment"))
            .union(payments.select("order_id", F.lit(False), F.lit(None).cast("timestamp_ntz"), payment)))


def _latest_state(changes: DataFrame) -> DataFrame:
    """Each order as the last batch that changed it left it."""
    state = F.max_by(F.struct("known", "purchased_at", "payments", "paid"), "number")
    return changes.groupBy("order_id").agg(state.alias("s")).select("order_id", "s.*")


def _due(latest: dt.datetime | None, days: int) -> Column:
    """Whether an order was bought ``days`` or more before the latest purchase."""
    limit = F.lit(latest - dt.timedelta(days=days) if latest else None).cast("timestamp_ntz")
    return F.coalesce(F.col("purchased_at") <= limit, F.lit(False))


def stream_order_payments(spark: SparkSession, source: str, out: str, days: int = 7,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Every order with its payments and whether it is ``paid``, ``waiting``, ``unpaid`` for
    ``days`` or more, or an ``unknown_order`` that only has payments.

    Orders that fall due unpaid are reported in ``out/unpaid`` by the batch that
    notices it; later payments still count.  The result doesn't depend on how the
    streams are cut into batches."""
    changes = PartedLog(spark, os.path.join(out, "changes"), CHANGES, calendar_date("purchased_at"))

    def latest_after(number: int) -> dt.datetime | None:
        path = os.path.join(out, "latest", f"batch={number}")
        return spark.read.parquet(path).first()["latest"] if fs.exists(spark, path) else None

    def apply(batch: DataFrame, number: int) -> None:
        own = batch.withColumn("number", F.lit(number).cast("long")).persist()
        changes.add(own, str(number))
        before = latest_after(number - 1)
        (own.agg(F.greatest(F.max("purchased_at"), F.lit(before).cast("timestamp_ntz")).alias("latest"))
         .write.mode("overwrite").parquet(os.path.join(out, "latest", f"batch={number}")))
        latest = latest_after(number)
        # Orders bought on the dates that fell due since the last batch, and those of this batch that came late.
        passed = (latest - before).days + 2 if before and latest else 0
        dates = [str((before - dt.timedelta(days=days - i)).date()) for i in range(passed)]
        fresh = _latest_state(changes.read(dates)).filter(~_due(before, days))
        (own.select(*fresh.columns).union(fresh).filter(_due(latest, days) & (F.col("payments") == 0)).distinct()
         .write.mode("overwrite").parquet(os.path.join(out, "unpaid", f"batch={number}")))
        own.unpersist()

    events = _events(read_stream(spark, source, "shop_orders", max_files_per_trigger),
                     read_stream(spark, source, "order_payments", max_files_per_trigger))
    paid = F.aggregate("rows", F.lit(0).cast(MONEY), lambda total, row: (total + row["payment_value"]).cast(MONEY))
    orders = (events.groupBy("order_id").agg(F.max("known").alias("known"), F.max("purchased_at").alias("purchased_at"),
                                             F.collect_set("payment").alias("rows"))
              .select("order_id", "known", "purchased_at", F.size("rows").cast("long").alias("payments"), paid.alias("paid")))
    run_to_end(orders.writeStream.outputMode("update").foreachBatch(apply), os.path.join(out, "checkpoint"))

    state = _latest_state(changes.read())
    latest = state.agg(F.max("purchased_at").alias("latest")).first()["latest"]
    named = (F.when(~F.col("known"), "unknown_order").when(F.col("payments") > 0, "paid")
             .when(_due(latest, days), "unpaid").otherwise("waiting"))
    return state.select("order_id", "purchased_at", "payments", "paid", named.alias("state"))
