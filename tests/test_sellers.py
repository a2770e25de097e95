"""Seller analyses on made-up rows, and the quality of the churn model."""

import datetime as dt
import os

import pyarrow as pa
import pytest

from mercado import jobs
from mercado.plans import sellers
from mercado.sources import Tables

from helpers import ts


def test_every_cent_is_shared(spark):
    """Made-up orders: a repeated line, NULL freight, free goods, no lines, no payments."""
    payments = spark.createDataFrame(
        [("a", 1, "10.00"), ("a", 1, "10.00"), ("a", 2, "0.01"), ("free", 1, "0.05"), ("none", 1, "7.00"), ("lost", 1, "1.00")],
        "order_id string, payment_sequential long, payment_value string").selectExpr(
            "order_id", "payment_sequential", "CAST(payment_value AS DECIMAL(18,2)) AS payment_value")
    lines = spark.createDataFrame(
        [("a", 1, "s", 1.0, None), ("a", 1, "s", 1.0, None), ("a", 2, "t", 1.0, 0.0), ("a", 3, "s", 0.5, 0.5),
         ("free", 1, "t", 0.0, 0.0), ("free", 2, "s", 0.0, None), ("unpaid", 1, "s", 3.0, 1.0), ("lost", 9, "t", 1.0, 1.0)],
        "order_id string, order_item_id long, seller_id string, price double, freight_value double").selectExpr(
            "order_id", "order_item_id", "seller_id", "CAST(price AS DECIMAL(18,2)) AS price",
            "CAST(freight_value AS DECIMAL(18,2)) AS freight_value")
    day = ts("2017-05-20 10:00:00")
    orders = spark.createDataFrame([("a", day), ("a", day), ("free", day), ("none", day), ("unpaid", None)],
                                   "order_id string, order_purchase_timestamp timestamp_ntz")
    found = {(r.seller_id, r.month): (r.orders, r.lines, float(r.goods), float(r.paid))
             for r in sellers.seller_payment_split(payments, lines, orders).collect()}
    may = dt.date(2017, 5, 1)
    assert found == {("s", may): (2, 3, 2.0, 6.69), ("t", may): (2, 2, 1.0, 3.37), (None, may): (1, 0, 0.0, 7.0),
                     ("s", None): (1, 1, 4.0, 0.0), ("t", None): (1, 1, 2.0, 1.0)}


def test_a_product_of_many_sellers_is_dealt_over_tasks(spark):
    """A made-up product that 3,000 sellers in 60 places sell to 60 places."""
    places = [(z, float(z % 10), float(z // 10), "c", "s") for z in range(60)] + [(5, 5.0, 0.0, "c", "s")]
    locations = spark.createDataFrame(places, "geolocation_zip_code_prefix long, geolocation_lat double, "
                                              "geolocation_lng double, geolocation_city string, geolocation_state string")
    merchants = spark.range(3000).selectExpr("CAST(id AS STRING) AS seller_id", "id % 50 + 1 AS seller_zip_code_prefix")
    lines = spark.range(6000).selectExpr("CAST(id AS STRING) AS order_id", "1L AS order_item_id", "'p' AS product_id",
                                         "CAST(id % 3000 AS STRING) AS seller_id")
    orders = spark.range(6000).selectExpr("CAST(id AS STRING) AS order_id", "CAST(id AS STRING) AS customer_id")
    buyers = spark.range(6000).selectExpr("CAST(id AS STRING) AS customer_id", "id % 61 AS customer_zip_code_prefix")
    found = sellers.nearer_seller_options(lines, orders, buyers, merchants, locations).collect()
    assert len(found) == sum(i % 61 < 60 for i in range(6000))
    for row in found:
        zip_code = int(row.order_id) % 61
        if 1 <= zip_code <= 50:
            assert row.nearest_km == 0
            assert row.nearest_seller_id == min(str(i) for i in range(3000) if i % 50 + 1 == zip_code)
        assert row.nearest_km <= row.km


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_churn_is_predicted(spark, data_root, size):
    folder = os.path.join(data_root, size)
    rows = [r for r in jobs.seller_churn_risk(spark, folder).collect() if r.churned is not None]
    churned, stayed = ([r.p_churn for r in rows if r.churned is kind] for kind in (True, False))
    wins = sum((a > b) + 0.5 * (a == b) for a in churned for b in stayed)
    assert wins / (len(churned) * len(stayed)) >= 0.75
    before = [r.churned for r in sellers.seller_quarters(Tables(spark, folder).partner_sales).filter(
        f"quarter < DATE'{rows[0].quarter}'").collect()]
    share = sum(before) / len(before)
    error = lambda guess: sum((guess(r) - r.churned) ** 2 for r in rows)
    assert error(lambda r: r.p_churn) < error(lambda r: share)


def test_churn_knows_nothing_of_later_sales(spark):
    """Made-up sales: predictions for a quarter stay when later sales change."""
    start = dt.datetime(2017, 1, 1)
    sales = [(i, f"s{i % 40}", start + dt.timedelta(days=(i * 37) % (60 + 12 * (i % 40))), 1) for i in range(4000)]
    later = dt.datetime(2018, 4, 1)
    sales.append((9999, "s1", later + dt.timedelta(days=100), 1))
    schema = "sale_id long, seller_id string, sold_at timestamp_ntz, price int"
    risk = lambda rows: {r.seller_id: r.p_churn for r in sellers.seller_churn_risk(spark.createDataFrame(rows, schema)).collect()
                         if r.quarter == dt.date(2018, 1, 1)}
    assert risk(sales) == pytest.approx(risk([s for s in sales if s[2] < later or s[0] == 9999]))


def test_one_quarter_of_sales_gives_no_model(spark):
    rows = spark.createDataFrame([(1, "s", ts("2017-05-01")), (2, "s", ts("2017-02-01"))],
                                 "sale_id long, seller_id string, sold_at timestamp_ntz")
    assert [(r.quarter, r.churned, r.p_churn) for r in sellers.seller_churn_risk(rows).collect()] == [
        (dt.date(2017, 1, 1), None, 0.5)]


def test_nearest_sellers_of_many_products_are_found_together():
    """Made-up places: sellers at one point, and a product with a single seller."""
    place = lambda name, value, lat, lng: {name: value, "lat": lat, "lng": lng}
    rows = [{"product_id": f"p{i}", "buyers": [place("zip", i, -23.0, -46.0), place("zip", i + 1000, -3.0, -60.0)],
             "sellers": [place("seller_id", s, *at) for s, at in
                         (("a", (-22.0, -46.0)), ("b", (-22.0, -46.0)), ("c", (-4.0, -60.0)))[:1 if i == 5 else 3]]} for i in range(50)]
    found = list(sellers._nearest([pa.RecordBatch.from_pylist(rows)]))
    assert len(found) == 1
    got = {(r["product_id"], r["buyer_zip"]): r["nearest_seller_id"] for r in found[0].to_pylist()}
    assert got == {(f"p{i}", i + far * 1000): "c" if far and i != 5 else "a" for i in range(50) for far in (0, 1)}
