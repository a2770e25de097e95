"""Recommendations against a plain walk over made-up purchases, and their hit rate."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from mercado import jobs
from mercado.plans import recommend


def _expected(purchases, k, reach, most):
    first = {}
    for person, product, at in purchases:
        first[person, product] = min(at, first.get((person, product), at))
    bought = defaultdict(list)
    for (person, product), at in sorted(first.items(), key=lambda x: (x[1], x[0][1])):
        bought[person].append(product)
    sold, together = Counter(p for own in bought.values() for p in own), Counter()
    for own in bought.values():
        for i, a in enumerate(own):
            for b in own[max(0, i - reach):i]:
                together[a, b] += 1 / math.sqrt(len(own))
                together[b, a] += 1 / math.sqrt(len(own))
    near = defaultdict(list)
    for (a, b), weight in together.items():
        near[a].append((-weight / sold[a], b))
    ranked = sorted(sold, key=lambda p: (-sold[p], p))
    out = {}
    for person, own in bought.items():
        score = Counter()
        for a in own:
            for strength, b in sorted(near[a])[:most]:
                score[b] -= strength
        popular = [p for p in ranked if p not in own][:k]
        scores = {b: s for b, s in score.items() if b not in own}
        out[person] = scores, popular
    return out


def test_recommendations_equal_a_plain_walk(spark):
    """Made-up persons; one has bought everything, one nearly so, one nothing that others buy."""
    pick, products = random.Random(2), [f"p{i:02}" for i in range(30)]
    rows = [(f"u{i % 60}", products[int(30 * pick.random() ** 2) % 30], i % 17) for i in range(400)]
    rows += [("all", p, i) for i, p in enumerate(products + ["odd"])] + [("most", p, 1) for p in products[:26]] + [("odd", "odd", 3)]
    expected = _expected(rows, 10, 20, 100)
    found = recommend.recommendations(
        spark.createDataFrame(rows, "customer_unique_id string, product_id string, at long")).collect()
    assert {r.customer_unique_id for r in found} == set(expected)
    for r in found:
        scores, popular = expected[r.customer_unique_id]
        assert r.best_sellers == popular
        best = sorted(scores.values(), reverse=True)[:10]
        assert (r.scores or []) == pytest.approx(best)
        assert [scores[p] for p in r.recommended[:len(best)]] == pytest.approx(best)
        assert len(set(r.recommended)) == len(r.recommended) == len(popular)
        assert r.recommended[len(best):] == [p for p in popular if p not in r.recommended[:len(best)]][:10 - len(best)]


def test_held_out_hits(spark, data_root):
    hits = jobs.recommendation_hit_rate(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len({r.customer_unique_id for r in hits}) == len(hits) > 1000
    assert sum(r.hit for r in hits) >= 1.1 * sum(r.best_seller_hit for r in hits)
    assert all(r.hit == (r.product_id in r.recommended) for r in hits)


def test_the_last_sale_is_held_out(spark):
    """Made-up sales: a repeated row, a tie in time, and a person with one sale."""
    rows = [(1, "u", "a", 5), (1, "u", "a", 5), (2, "u", "b", 9), (3, "u", "a", 9), (4, "v", "b", 1), (5, "w", "b", 1), (6, "w", "a", 2)]
    sales = spark.createDataFrame(rows, "sale_id long, customer_unique_id string, product_id string, sold_at long")
    found = {r.customer_unique_id: r for r in recommend.held_out_hits(sales).collect()}
    assert {u: (r.product_id, r.recommended, r.hit) for u, r in found.items()} == {"u": ("a", [], False), "w": ("a", ["a"], True)}


def test_scored_products_are_not_shuffled_one_by_one(spark):
    """Made-up purchases.  Lists go to a person's task and become pairs there."""
    bought = spark.createDataFrame([(i % 7, i % 5, i) for i in range(40)], "person long, product long, at long")
    sold = bought.groupBy("product").agg({"person": "count"}).toDF("product", "persons")
    scored = recommend.best_neighbours(bought, recommend.product_neighbours(bought, sold), 3)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(person#" in plan
    assert not re.search(r"hashpartitioning\(\w+#\d+L?, \w+#", plan)


def test_orders_and_lines_are_dealt_once(spark):
    """Made-up rows, some of them twice."""
    orders = spark.createDataFrame([(i % 6, i % 6, i % 6) for i in range(9)], "order_id int, customer_id int, order_purchase_timestamp int")
    lines = spark.createDataFrame([(i % 6, f"p{i % 6}") for i in range(8)], "order_id int, product_id string")
    buyers = spark.createDataFrame([(i, f"u{i // 2}") for i in range(6)], "customer_id int, customer_unique_id string")
    found = recommend.dated_purchases(*(t.hint("merge") for t in (orders, lines, buyers)))
    assert sorted((r.customer_unique_id, r.product_id, r["at"]) for r in found.collect()) == [(f"u{i // 2}", f"p{i}", i) for i in range(6)]
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len(re.findall(r"Exchange hashpartitioning\(order_id#\d+", plan)) == 2
