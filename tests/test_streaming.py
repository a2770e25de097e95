"""Streaming jobs over tables that arrive as several files, with a restart
in the middle: the final tables equal the batch answers."""

import datetime
import os
import shutil
import time
from collections import defaultdict
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mercado.plans.pipeline import daily_order_kpis
from mercado.sources import read_table
from mercado.sources.upsert import PartedLog, VersionedTable, arrival_order
from mercado.streaming import jobs as streams

from helpers import rows_of, same_rows

PARTS = 3


def _split(src_folder: str, table: str, dest: str) -> list[str]:
    """Write ``table`` of ``src_folder`` as PARTS files in row order."""
    data = pq.read_table(os.path.join(src_folder, f"{table}.parquet"))
    folder = os.path.join(dest, f"{table}.parquet")
    os.makedirs(folder)
    step = -(-data.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


def _arrive_in_two_runs(sample, table, scratch, run):
    """Run ``run(source, out)`` on the first two files, then again after the
    last file arrived, with the same output folder."""
    staged = os.path.join(scratch, "staged")
    source = os.path.join(scratch, "source")
    os.makedirs(os.path.join(source, f"{table}.parquet"))
    parts = _split(sample, table, staged)
    out = os.path.join(scratch, "out")
    for p in parts[:2]:
        shutil.copy2(p, os.path.join(source, f"{table}.parquet"))
    run(source, out)
    shutil.copy2(parts[2], os.path.join(source, f"{table}.parquet"))
    return run(source, out)


def test_order_upsert_survives_restart(spark, sample, scratch):
    result = _arrive_in_two_runs(sample, "shop_orders", scratch, lambda s, o: streams.stream_order_upsert(
        spark, s, o, max_files_per_trigger=1))
    orders = read_table(spark, sample, "shop_orders")
    expected = orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()).distinct()
    assert same_rows(rows_of(result), rows_of(expected), ordered=False)


def test_lines_dedupe_survives_restart(spark, sample, scratch):
    result = _arrive_in_two_runs(sample, "order_lines", scratch,
                                 lambda s, o: streams.stream_order_lines_dedupe(spark, s, o, 1))
    expected = read_table(spark, sample, "order_lines").distinct()
    assert result.count() == expected.count()
    assert result.select("order_id", "order_item_id").distinct().count() == result.count()


def test_daily_kpis_restate_only_touched_dates(spark, sample, scratch):
    t = {n: read_table(spark, sample, n) for n in ("buyers", "order_lines", "order_payments")}
    result = _arrive_in_two_runs(sample, "shop_orders", scratch, lambda s, o: streams.incremental_daily_kpis(
        spark, s, t["buyers"], t["order_lines"], t["order_payments"], o, 1))
    expected = daily_order_kpis(read_table(spark, sample, "shop_orders"), t["buyers"],
                                t["order_lines"], t["order_payments"])
    assert same_rows(rows_of(result), rows_of(expected), ordered=True)
    output = VersionedTable(spark, os.path.join(scratch, "out", "daily_kpis", "output"),
                            result.schema)
    assert len(output.applied_batches()) == PARTS


def test_hourly_orders_match_batch(spark, sample, scratch):
    buyers = read_table(spark, sample, "buyers")
    result = _arrive_in_two_runs(sample, "shop_orders", scratch, lambda s, o: streams.stream_hourly_orders(
        spark, s, buyers, o, 1))
    orders = read_table(spark, sample, "shop_orders").where(F.col("order_purchase_timestamp").isNotNull())
    expected = (orders.join(buyers, "customer_id", "left")
                .groupBy(F.date_trunc("hour", "order_purchase_timestamp").cast("timestamp_ntz").alias("w"))
                .agg(F.count_distinct("order_id"), F.count_distinct("customer_unique_id")))
    got = [(r[0], r[2], r[3]) for r in rows_of(result)]
    assert same_rows(got, rows_of(expected), ordered=False)


def test_payment_totals_rerun_batch_changes_nothing(spark, sample, scratch):
    result = _arrive_in_two_runs(sample, "order_payments", scratch,
                                 lambda s, o: streams.stream_payment_totals(spark, s, o, 1))
    again = streams.stream_payment_totals(spark, os.path.join(scratch, "source"),
                                          os.path.join(scratch, "out"), 1)
    assert rows_of(result) == rows_of(again)
    p = read_table(spark, sample, "order_payments").distinct()
    assert result.agg(F.sum("payments")).first()[0] == p.count()


def _hourly_in_time(path, delay=datetime.timedelta(days=2)):
    """Orders per hour by a plain walk over the rows in arrival order."""
    data = pq.read_table(path, columns=["order_id", "order_purchase_timestamp"])
    latest, hours = datetime.datetime.min, defaultdict(set)
    for order, t in zip(*(c.to_pylist() for c in data.columns)):
        if t is None:
            continue
        if latest == datetime.datetime.min or t >= latest - delay:
            hours[t.replace(minute=0, second=0, microsecond=0)].add(order)
        latest = max(latest, t)
    return {hour: len(orders) for hour, orders in hours.items()}


def test_late_order_cutoff_checks_every_row(spark, sample, scratch):
    expected = _hourly_in_time(os.path.join(sample, "shop_orders.parquet"))
    one = streams.stream_late_order_cutoff(spark, sample, os.path.join(scratch, "one"))
    assert {r["window_start"]: r["orders"] for r in one.collect()} == expected
    many = _arrive_in_two_runs(sample, "shop_orders", scratch, lambda s, o: streams.stream_late_order_cutoff(
        spark, s, o, max_files_per_trigger=1))
    assert {r["window_start"]: r["orders"] for r in many.collect()} == expected
    orders = read_table(spark, sample, "shop_orders").where("order_purchase_timestamp IS NOT NULL")
    assert sum(expected.values()) < orders.select("order_id").distinct().count()


def test_late_rows_are_found_across_chunks(spark, sample):
    orders = read_table(spark, sample, "shop_orders")
    rows = orders.select("order_id", streams.PURCHASE, arrival_order(orders).alias("_order")).where(
        F.col(streams.PURCHASE).isNotNull())
    whole = streams.drop_late(rows, None, "2 days")
    assert same_rows(rows_of(streams.drop_late(rows, None, "2 days", chunk=100)), rows_of(whole), ordered=False)
    assert streams.drop_late(rows, "2100-01-01 00:00:00", "2 days").isEmpty()


def test_batches_leave_untouched_parts_alone(spark, sample, scratch):
    buyers = spark.createDataFrame([("c1", "p1"), ("c2", "p2")], "customer_id string, customer_unique_id string")
    source = os.path.join(scratch, "source")
    os.makedirs(os.path.join(source, "shop_orders.parquet"))
    schema = pq.read_schema(os.path.join(sample, "shop_orders.parquet"))

    def arrive(name, order, customer, month):
        row = {f: None for f in schema.names} | {"order_id": order, "customer_id": customer, "order_status": "created",
                                                 "order_purchase_timestamp": datetime.datetime(2018, month, 1, 10)}
        pq.write_table(pa.Table.from_pylist([row], schema),
                       os.path.join(source, "shop_orders.parquet", name))
        return (streams.stream_hourly_orders(spark, source, buyers, os.path.join(scratch, "hours")),
                streams.stream_order_upsert(spark, source, os.path.join(scratch, "orders")))

    def files(frame):
        return {unquote(f).split("part=")[1].split("/")[0]: f for f in frame.inputFiles()}

    first = [files(f) for f in arrive("a.parquet", "o1", "c1", 1)]
    hours, orders = arrive("b.parquet", "o2", "c2", 2)
    for before, after in zip(first, (files(hours), files(orders))):
        assert len(after) == 2 and before.items() <= after.items()
    hours, _ = arrive("c.parquet", "o3", "c2", 2)
    assert [r["orders"] for r in hours.collect()] == [1, 2]
    assert first[0].items() <= files(hours).items()


def test_low_review_alerts_survive_restart(spark, sample, scratch):
    orders, buyers, lines = (read_table(spark, sample, n) for n in ("shop_orders", "buyers", "order_lines"))
    result = _arrive_in_two_runs(sample, "order_reviews", scratch, lambda s, o: streams.stream_low_review_alerts(
        spark, s, orders, buyers, lines, o, 1))
    whole = streams.stream_low_review_alerts(spark, sample, orders, buyers, lines, os.path.join(scratch, "whole"))
    assert same_rows(rows_of(result), rows_of(whole), ordered=False)
    low = read_table(spark, sample, "order_reviews").where("review_score <= 2")
    assert result.count() == low.select("review_id", "order_id").distinct().count()


def test_sliding_orders_survive_restart(spark, sample, scratch):
    buyers = read_table(spark, sample, "buyers")
    result = _arrive_in_two_runs(sample, "shop_orders", scratch, lambda s, o: streams.stream_state_sliding_orders(
        spark, s, buyers, o, max_files_per_trigger=1))
    whole = streams.stream_state_sliding_orders(spark, sample, buyers, os.path.join(scratch, "whole"))
    assert rows_of(result) == rows_of(whole)


def test_buyer_sessions_across_batches_equal_one_batch(spark, sample, scratch):
    buyers = read_table(spark, sample, "buyers")
    result = _arrive_in_two_runs(sample, "shop_orders", scratch, lambda s, o: streams.stream_buyer_sessions(
        spark, s, buyers, o, max_files_per_trigger=1))
    whole = streams.stream_buyer_sessions(spark, sample, buyers, os.path.join(scratch, "whole"))
    assert rows_of(result) == rows_of(whole)
    assert result.count() > 0


@pytest.mark.parametrize("ahead", ["shop_orders", "order_payments"])
def test_orders_meet_their_payments_in_any_order(spark, sample, scratch, ahead):
    """One stream runs ahead, then the other's files arrive, with a restart between."""
    from mercado.streaming.unpaid import stream_order_payments

    tables = [ahead, *{"shop_orders", "order_payments"} - {ahead}]
    staged = {t: _split(sample, t, os.path.join(scratch, "staged")) for t in tables}
    source, out = os.path.join(scratch, "source"), os.path.join(scratch, "out")
    arrive = lambda table, files: [shutil.copy2(f, os.path.join(source, f"{table}.parquet")) for f in files]
    for table in tables:
        os.makedirs(os.path.join(source, f"{table}.parquet"))
    arrive(ahead, staged[ahead])
    arrive(tables[1], staged[tables[1]][:1])
    first = {r.order_id: r for r in stream_order_payments(spark, source, out, max_files_per_trigger=1).collect()}
    reported = {r.order_id for r in spark.read.parquet(os.path.join(out, "unpaid")).collect()}
    arrive(tables[1], staged[tables[1]][1:])
    result = stream_order_payments(spark, source, out, max_files_per_trigger=1)
    whole = stream_order_payments(spark, sample, os.path.join(scratch, "at_once"))
    assert same_rows(rows_of(result), rows_of(whole), ordered=False)
    unpaid = {r.order_id for r in result.filter("state = 'unpaid'").collect()}
    assert unpaid <= {r.order_id for r in spark.read.parquet(os.path.join(out, "unpaid")).collect()}
    if ahead == "shop_orders":
        # Most orders were unpaid for long when the first run ended; nearly all are paid now.
        assert reported == {o for o, r in first.items() if r.state == "unpaid"} and len(reported) > 10 * len(unpaid) > 0


def test_batches_without_adaptive_execution_write_few_files(spark, scratch):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = session.range(4000).select("id", (F.col("id") % 40).alias("day")).repartition(8)
    log = PartedLog(session, os.path.join(scratch, "log"), rows.schema, F.col("day"))
    log.add(rows, "0")
    assert log.read().distinct().count() == 4000
    files = [f for _, _, names in os.walk(log.path) for f in names if f.endswith(".parquet")]
    assert len(files) < 40 + 8
