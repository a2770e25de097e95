"""The streaming jobs.  Each takes the folder its source table arrives in and
an output folder holding the checkpoint and the tables it maintains, runs
until the available input is processed, and returns the resulting table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercado.operators import global_position, grand_total
from mercado.plans.pipeline import daily_order_kpis
from mercado.sources import ORDER_STATUSES, SCHEMAS
from mercado.sources.upsert import (
    PartedLog, VersionedTable, arrival_order, input_order, key_part, latest_per_key, merge_latest,
)
from mercado.streaming.restate import RestatedTable
from mercado.streaming.sources import read_stream, run_to_end

PURCHASE = "order_purchase_timestamp"
ORDER_COLUMNS = SCHEMAS["shop_orders"].fieldNames()


def stream_order_upsert(spark: SparkSession, source: str, out: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate arriving order rows, quarantine invalid ones and merge valid
    ones into an order table holding the last valid row per order id."""
    stream = read_stream(spark, source, "shop_orders", max_files_per_trigger)
    stream = stream.select(*ORDER_COLUMNS, arrival_order(stream).alias("_order"))
    table = VersionedTable(spark, os.path.join(out, "orders"), SCHEMAS["shop_orders"], key_part("order_id"))
    valid = (F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
             & F.col("order_status").isin(*ORDER_STATUSES))

    def apply(batch: DataFrame, batch_id: int) -> None:
        (batch.where(~F.coalesce(valid, F.lit(False))).drop("_order")
         .write.mode("overwrite").parquet(os.path.join(out, "quarantine", f"batch={batch_id}")))
        merge_latest(table, batch.where(valid), "order_id", F.col("_order"), str(batch_id))

    run_to_end(stream.writeStream.foreachBatch(apply), os.path.join(out, "checkpoint"))
    return table.read()


def stream_order_lines_dedupe(spark: SparkSession, source: str, out: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each (order_id, order_item_id) once to an append-only table,
    across batches and restarts.  New keys are checked against the written rows
    of the same key parts, so nothing has to be remembered in memory."""
    stream = (read_stream(spark, source, "order_lines", max_files_per_trigger)
              .where(F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull()))
    lines = PartedLog(spark, os.path.join(out, "order_lines"), SCHEMAS["order_lines"], key_part("order_id"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines.add_new(batch, ["order_id", "order_item_id"], str(batch_id))

    run_to_end(stream.writeStream.foreachBatch(apply), os.path.join(out, "checkpoint"))
    return lines.read()


def _restated_stream(spark: SparkSession, source: str, out: str, table: str,
                     restated_factory, prepare, max_files_per_trigger) -> DataFrame:
    stream = prepare(read_stream(spark, source, table, max_files_per_trigger))
    restated = restated_factory(stream)
    run_to_end(stream.writeStream.foreachBatch(restated.apply), os.path.join(out, "checkpoint"))
    return restated.read()


def _timed_orders(stream: DataFrame) -> DataFrame:
    return stream.where(F.col(PURCHASE).isNotNull()).select("order_id", "customer_id", PURCHASE)


def _month(time: str) -> Column:
    return F.date_format(time, "yyyy-MM")


def _by_hour(orders: DataFrame) -> DataFrame:
    return orders.withColumn("window_start", F.date_trunc("hour", PURCHASE).cast("timestamp_ntz"))


def stream_hourly_orders(spark: SparkSession, source: str, buyers: DataFrame, out: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct orders and persons per hour of purchase time, restating the
    hours late rows fall into."""
    people = buyers.select("customer_id", "customer_unique_id")

    def compute(rows):
        return (rows.join(people, "customer_id", "left").groupBy("window_start").agg(
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_unique_id").alias("persons"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
                    .alias("window_end"), "orders", "persons"))

    def factory(stream):
        return RestatedTable(spark, os.path.join(out, "hourly"), ["window_start"], _by_hour, compute,
                             ["order_id"], _month("window_start"), stream)

    return _restated_stream(spark, source, out, "shop_orders", factory, _timed_orders,
                            max_files_per_trigger).orderBy("window_start")


def drop_late(orders: DataFrame, latest: str | None, delay: str, chunk: int = 100_000) -> DataFrame:
    """Drop orders bought more than ``delay`` before the latest purchase time
    among ``latest`` and all orders that arrived earlier, by ``_order``.

    Files are cut into chunks of ``chunk`` rows.  The latest time before a row is
    that of the earlier chunks, one row each, or of the rows before it in its own."""
    rows = orders.withColumn("_chunk", F.struct(
        "_order.file_modification_time", "_order.file_path",
        F.floor(F.col("_order.row_index") / chunk).alias("number")))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    chunks = (rows.groupBy("_chunk").agg(F.max(PURCHASE).alias("_top"))
              .select("_chunk", F.max("_top").over(earlier.orderBy("_chunk")).alias("_before")))
    within = F.max(PURCHASE).over(earlier.partitionBy("_chunk").orderBy("_order"))
    seen = F.greatest("_before", "_within", F.lit(latest).cast("timestamp_ntz"))
    return (rows.withColumn("_within", within).join(chunks, "_chunk")
            .where(seen.isNull() | (F.col(PURCHASE) >= seen - F.expr(f"INTERVAL {delay}")))
            .select(*orders.columns))


def stream_late_order_cutoff(spark: SparkSession, source: str, out: str, delay: str = "2 days",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct orders per hour of purchase time from an order stream that
    gives up on rows more than ``delay`` behind the latest purchase time seen.

    Every row is held against the rows that arrived before it, in its own batch
    too, so the result doesn't depend on how the stream is cut into batches.  (An
    event-time watermark moves only between batches.)  The latest time is saved
    with each batch's counts.  Rows without a purchase time are dropped and
    repeated order rows count once."""
    stream = read_stream(spark, source, "shop_orders", max_files_per_trigger)
    stream = (stream.select("order_id", PURCHASE, arrival_order(stream).alias("_order"))
              .where(F.col(PURCHASE).isNotNull()))

    def keyed(orders):
        return _by_hour(orders).select("order_id", "window_start")

    def compute(facts):
        return (facts.groupBy("window_start").agg(F.count_distinct("order_id").alias("orders"))
                .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        "orders"))

    hourly = RestatedTable(spark, os.path.join(out, "hourly"), ["window_start"], keyed, compute,
                           ["order_id"], _month("window_start"), stream)

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest = hourly.output.note()
        newest = batch.agg(F.greatest(F.max(PURCHASE), F.lit(latest).cast("timestamp_ntz")).cast("string")).first()[0]
        hourly.apply(drop_late(batch, latest, delay), batch_id, note=newest)

    run_to_end(stream.writeStream.foreachBatch(apply), os.path.join(out, "checkpoint"))
    return hourly.read().orderBy("window_start")


def stream_state_sliding_orders(spark: SparkSession, source: str, buyers: DataFrame, out: str,
                                days: int = 7, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct orders per buyer state over ``days``-day windows starting at
    every midnight; an order lies in ``days`` windows."""
    states = buyers.select("customer_id", "customer_state")

    def keyed(facts):
        day = F.to_date(PURCHASE)
        starts = F.sequence(F.date_sub(day, days - 1), day)
        return (facts.join(states, "customer_id")
                .select("order_id", "customer_state", F.explode(
                    F.transform(starts, lambda d: d.cast("timestamp_ntz"))).alias("window_start")))

    def compute(rows):
        return (rows.groupBy("customer_state", "window_start")
                .agg(F.count_distinct("order_id").alias("orders"))
                .select("customer_state", "window_start",
                        (F.col("window_start") + F.expr(f"INTERVAL {days} DAYS")).alias("window_end"),
                        "orders"))

    def factory(stream):
        return RestatedTable(spark, os.path.join(out, "sliding"), ["customer_state", "window_start"],
                             keyed, compute, ["order_id"], _month("window_start"), stream)

    return _restated_stream(spark, source, out, "shop_orders", factory, _timed_orders,
                            max_files_per_trigger).orderBy("customer_state", "window_start")


def stream_buyer_sessions(spark: SparkSession, source: str, buyers: DataFrame, out: str,
                          gap_minutes: int = 30, max_files_per_trigger: int | None = None) -> DataFrame:
    """Shopping sessions per person: purchases less than ``gap_minutes``
    apart form one session; sessions are recomputed for the parts of the persons
    whose orders arrive."""
    people = buyers.select("customer_id", "customer_unique_id")
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")

    def keyed(facts):
        return facts.join(people, "customer_id")

    def compute(rows):
        # Rows are placed by global position in (person, time, order id)
        # order and meet their predecessor by an equi-join on position, so
        # one person's orders never have to meet in a single task.
        person = "customer_unique_id"
        ranked = global_position(rows.select(person, "order_id", PURCHASE).distinct(),
                                 [F.col(person), F.col(PURCHASE), F.col("order_id")], "_pos")
        previous = ranked.select((F.col("_pos") + 1).alias("_pos"), F.col(person).alias("_pp"),
                                 F.col(PURCHASE).alias("_pt"))
        is_start = (F.col("_pp").isNull() | (F.col("_pp") != F.col(person))
                    | (F.col(PURCHASE) >= F.col("_pt") + gap))
        starts = (ranked.join(previous, "_pos", "left").where(is_start)
                  .select(person, "_pos", PURCHASE))
        numbered = global_position(starts, [F.col("_pos")], "_spos")
        following = numbered.select((F.col("_spos") - 1).alias("_spos"),
                                    F.col("_pos").alias("_next_pos"))
        last_pos = F.coalesce("_next_pos", grand_total(ranked, F.count("*"))) - 1
        last = ranked.select(F.col("_pos").alias("_last_pos"), F.col(PURCHASE).alias("_last"))
        return (numbered.join(following, "_spos", "left").withColumn("_last_pos", last_pos)
                .join(last, "_last_pos")
                .select(person, F.col(PURCHASE).alias("session_start"),
                        (F.col("_last") + gap).alias("session_end"),
                        (F.col("_last_pos") - F.col("_pos") + 1).alias("orders")))

    def factory(stream):
        return RestatedTable(spark, os.path.join(out, "sessions"), ["customer_unique_id"], keyed,
                             compute, ["order_id"], key_part("customer_unique_id"), stream)

    return _restated_stream(spark, source, out, "shop_orders", factory, _timed_orders,
                            max_files_per_trigger).orderBy("customer_unique_id", "session_start")


def stream_payment_totals(spark: SparkSession, source: str, out: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Payments, distinct orders, value and largest installment plan per
    payment type, updated after every batch; a repeated payment key counts
    once.  Totals are kept for each part of the orders, and all payments of an
    order are in one part, so a batch only recounts its orders' parts."""
    def keyed(payments):
        return payments.withColumn("order_part", key_part("order_id"))

    def compute(facts):
        return facts.groupBy("order_part", "payment_type").agg(
            F.count("*").alias("payments"), F.count_distinct("order_id").alias("orders"),
            F.sum(F.col("payment_value").cast("decimal(38,2)")).alias("total_value"),
            F.max("payment_installments").alias("max_installments"))

    def factory(stream):
        return RestatedTable(spark, os.path.join(out, "totals"), ["order_part"], keyed, compute,
                             ["order_id", "payment_sequential"], F.col("order_part"), stream)

    parts = _restated_stream(spark, source, out, "order_payments", factory,
                             lambda s: s.select(*SCHEMAS["order_payments"].fieldNames()), max_files_per_trigger)
    return parts.groupBy("payment_type").agg(
        F.sum("payments").alias("payments"), F.sum("orders").alias("orders"),
        F.sum("total_value").cast("decimal(38,2)").alias("total_value"),
        F.max("max_installments").alias("max_installments")).orderBy("payment_type")


def incremental_daily_kpis(spark: SparkSession, source: str, buyers: DataFrame,
                           lines: DataFrame, payments: DataFrame, out: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The daily order KPI table kept current from arriving order rows; only
    the purchase dates a batch touches are recomputed and rewritten."""
    def keyed(facts):
        return (facts.where(F.col(PURCHASE).isNotNull())
                .withColumn("purchase_date", F.to_date(PURCHASE)))

    def compute(rows):
        return daily_order_kpis(rows.drop("purchase_date"), buyers, lines, payments)

    def factory(stream):
        return RestatedTable(spark, os.path.join(out, "daily_kpis"), ["purchase_date"], keyed,
                             compute, ORDER_COLUMNS, F.col("purchase_date"), stream,
                             fact_part=_month("purchase_date"))

    return _restated_stream(spark, source, out, "shop_orders", factory,
                            lambda s: s.select(*ORDER_COLUMNS), max_files_per_trigger
                            ).orderBy("purchase_date")


def stream_low_review_alerts(spark: SparkSession, source: str, orders: DataFrame,
                             buyers: DataFrame, lines: DataFrame, out: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Append an alert for every distinct low-scored review as it arrives,
    with the order's status (its last row in table order), buyer state and
    sorted sellers; the written alerts are exactly-once across restarts."""
    stream = (read_stream(spark, source, "order_reviews", max_files_per_trigger)
              .where(F.col("review_score").isin(1, 2)))
    orders = orders.select("order_id", "customer_id", "order_status", input_order(orders).alias("_order"))

    def described(reviews: DataFrame) -> DataFrame:
        wanted = reviews.select("order_id").distinct()
        last_rows = latest_per_key(orders.join(wanted, "order_id", "left_semi"), "order_id", F.col("_order"))
        context = (last_rows.join(buyers.select("customer_id", "customer_state"), "customer_id", "left")
                   .select("order_id", "order_status", "customer_state"))
        sellers = (lines.join(wanted, "order_id", "left_semi")
                   .groupBy("order_id").agg(F.array_sort(F.collect_set("seller_id")).alias("sellers")))
        return (reviews.join(context, "order_id", "left").join(sellers, "order_id", "left")
                .select("review_id", "order_id", "review_score", "order_status", "customer_state",
                        F.coalesce("sellers", F.array().cast("array<string>")).alias("sellers"),
                        F.coalesce(F.col("review_comment_message").rlike(r"(?U)\S"), F.lit(False))
                        .alias("has_message")))

    schema = described(spark.createDataFrame([], stream.schema)).schema
    alerts = PartedLog(spark, os.path.join(out, "alerts"), schema, key_part("order_id"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        alerts.add_new(described(batch), ["review_id", "order_id"], str(batch_id))

    run_to_end(stream.writeStream.foreachBatch(apply), os.path.join(out, "checkpoint"))
    return alerts.read()
