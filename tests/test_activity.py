"""Active persons against exact counts, and purchase sequences against a plain search."""

import datetime as dt
import itertools
import os
import random
from collections import defaultdict

from mercado import jobs
from mercado.plans.sequences import purchase_sequences

from helpers import duckdb_over


def test_active_persons_are_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    by_day = defaultdict(set)
    for day, person in duckdb_over(folder).execute("""
            SELECT order_purchase_timestamp::DATE, customer_unique_id FROM shop_orders JOIN buyers USING (customer_id)
            WHERE order_purchase_timestamp IS NOT NULL
            UNION SELECT sold_at::DATE, customer_unique_id FROM partner_sales""").fetchall():
        by_day[day].add(person)
    found = jobs.active_persons(spark, folder).collect()
    first, last = min(by_day), max(by_day)
    assert sorted(r.day for r in found) == [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    for r in found:
        for span in (1, 7, 28, 365):
            exact = len(set().union(*(by_day.get(r.day - dt.timedelta(days=i), ()) for i in range(span))))
            assert abs(r[f"persons_{span}d"] - exact) <= 0.05 * exact


def test_purchase_sequences_equal_a_plain_search(spark):
    """Made-up sales with ties in time, repeated rows and products without a category."""
    pick = random.Random(3)
    products = {"p1": "a", "p2": "b", "p3": "b", "p4": "long name", "p5": None}
    rows = [(i, f"u{pick.randrange(25)}", pick.choice([*products, "unknown"]), pick.randrange(8)) for i in range(130)]
    sales = spark.createDataFrame(rows + rows[:9], "sale_id long, customer_unique_id string, product_id string, sold_at long")
    catalog = spark.createDataFrame(list(products.items()), "product_id string, product_category_name string")

    persons = defaultdict(list)
    for _, person, product, at in rows:
        if products.get(product):
            persons[person].append((at, products[product]))

    def bought(own, steps):
        at = -1
        for step in steps:
            at = min((t for t, category in own if category == step and t > at), default=None)
            if at is None:
                return False
        return True

    count = lambda steps: sum(bought(own, steps) for own in persons.values())
    expected = {}
    for length in range(2, 9):
        for steps in itertools.product(["a", "b", "long name"], repeat=length):
            if 100 * count(steps) >= 20 * len(persons):
                expected[" > ".join(steps)] = (length, count(steps), count(steps) / count(steps[:-1]))
    found = {r.sequence: tuple(r)[1:] for r in purchase_sequences(sales, catalog, percent=20).collect()}
    assert found == expected and any(length > 2 for length, *_ in expected.values())
