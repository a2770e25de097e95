"""The core analyses on the hand-checkable tables, with their exact rows and
row order."""

import datetime as dt

import pytest

from mercado.plans import delivery, geography, payments, trends

from golden import golden_tables
from helpers import rows_of


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def test_order_time_range(t):
    assert rows_of(trends.order_time_range(t["shop_orders"])) == [
        (dt.datetime(2018, 9, 1, 19), dt.datetime(2016, 12, 31, 6, 59, 59), 21)]


def test_geo_coverage(t):
    assert rows_of(geography.geo_coverage(t["zip_locations"])) == [(4, 3)]


def test_yearly_order_growth(t):
    assert rows_of(trends.yearly_order_growth(t["shop_orders"], view=None)) == [
        (2016, 1, None, None), (2017, 2, 1, 50.0), (2018, 3, 2, 33.33)]


def test_yearly_order_growth_previous_base(t):
    out = trends.yearly_order_growth(t["shop_orders"], base="previous", growth_name="growth",
                                     view=None)
    assert rows_of(out) == [(2016, 1, None, None), (2017, 2, 1, 100.0), (2018, 3, 2, 50.0)]


def test_monthly_seasonality(t):
    assert rows_of(trends.monthly_seasonality(t["shop_orders"])) == [
        (1, "January", 2, None, None), (3, "March", 1, 2, -50.0), (8, "August", 1, 1, 0.0),
        (9, "September", 1, 1, 0.0), (12, "December", 1, 1, 0.0)]


def test_orders_by_time_of_day(t):
    assert rows_of(trends.orders_by_time_of_day(t["shop_orders"])) == [
        (2, "afternoon", 33.33), (2, "morning", 33.33), (1, "dawn", 16.67), (1, "night", 16.67)]


def test_state_monthly_orders(t):
    out = trends.state_monthly_orders(t["shop_orders"], t["buyers"], view=None)
    assert rows_of(out) == [
        (None, 9, 1, 1, None), ("MG", 8, 1, 1, None), ("RJ", 1, 1, 1, None),
        ("RJ", 3, 1, 2, 0.0), ("SP", 1, 1, 1, None), ("SP", 12, 1, 2, 0.0)]


def test_state_monthly_orders_registers_view(spark, t):
    trends.state_monthly_orders(t["shop_orders"], t["buyers"])
    assert spark.table("monthly_orders_per_state").count() == 6


def test_customer_distribution(t):
    assert rows_of(geography.customer_distribution(t["buyers"])) == [
        ("SP", 2, 50.0), ("MG", 1, 25.0), ("RJ", 1, 25.0)]


def test_payment_growth(t):
    assert rows_of(payments.payment_growth(t["shop_orders"], t["order_payments"])) == [
        (500.0, 200.0, 150.0)]


def test_state_order_value(t):
    out = geography.state_order_value(t["order_payments"], t["shop_orders"], t["buyers"],
                                      t["zip_locations"])
    assert rows_of(out) == [("SP", 4, 850.0, 61.0), ("RJ", 2, 400.0, 200.0)]


def test_state_freight(t):
    out = geography.state_freight(t["order_lines"], t["merchants"], t["zip_locations"])
    assert rows_of(out) == [("SP", 3, 135.0, 17.0), ("RJ", 2, 45.0, 23.0)]


def test_delivery_times(t):
    out = delivery.delivery_times(t["shop_orders"]).orderBy("order_id")
    d = dt.date
    assert rows_of(out) == [
        ("o1", d(2016, 12, 31), d(2017, 1, 10), d(2017, 1, 5), 4, 9, 4, "Early Delivery"),
        ("o2", d(2017, 1, 15), d(2017, 1, 20), d(2017, 1, 20), 5, 4, 0, "On Time"),
        ("o3", d(2017, 3, 10), d(2017, 3, 15), d(2017, 3, 16), 5, 4, -1, "Late Delivery"),
        ("o4", d(2018, 1, 20), d(2018, 1, 30), d(2018, 1, 29), 8, 9, 0, "On Time"),
        ("o6", d(2018, 9, 1), d(2018, 9, 5), d(2018, 9, 4), 2, 3, 1, "Early Delivery")]


def test_freight_extremes(t):
    out = geography.freight_extremes(t["order_lines"], t["merchants"], t["zip_locations"])
    assert sorted(rows_of(out)) == sorted([
        ("RJ", 22.5, "Highest"), ("SP", 16.88, "Highest"),
        ("SP", 16.88, "Lowest"), ("RJ", 22.5, "Lowest")])


def test_delivery_time_extremes(t):
    out = delivery.delivery_time_extremes(t["shop_orders"], t["buyers"])
    assert rows_of(out) == [("RJ", 6.5, "Lowest"), ("SP", 4.5, "Lowest"),
                            ("RJ", 6.5, "Highest"), ("SP", 4.5, "Highest")]


def test_delivery_vs_estimate(t):
    assert rows_of(delivery.delivery_vs_estimate(t["shop_orders"], t["buyers"])) == [
        ("RJ", -0.5), ("SP", 2.0)]
    assert rows_of(delivery.fastest_delivery_states(t["shop_orders"], t["buyers"])) == [
        ("SP", 2.0), ("RJ", -0.5)]


def test_payment_type_monthly(t):
    assert rows_of(payments.payment_type_monthly(t["order_payments"], t["shop_orders"])) == [
        ("card", 1, 2, None), ("card", 3, 1, 2), ("card", 9, 1, 1), ("card", 12, 1, 1),
        ("voucher", 1, 2, None), ("voucher", 8, 1, 2)]


def test_installment_distribution(t):
    assert rows_of(payments.installment_distribution(t["order_payments"])) == [
        (1, 5), (3, 2), (2, 1)]
