"""Analyses without a fixed expected output, checked against brute-force
answers or the laws their results must obey."""

import datetime
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from mercado import jobs
from mercado.plans import networks, pipeline
from mercado.sources import Tables, read_table


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def t(spark, sample):
    return Tables(spark, sample)


def test_frequent_products_bounds(spark, sample, t):
    share = 0.01
    exact = {r[0]: r[1] for r in t.order_lines.groupBy("product_id").count().collect()}
    n = sum(exact.values())
    got = {r[0]: r[1] for r in jobs.frequent_products(spark, sample).collect()}
    for product, count in exact.items():
        if count >= share * n:
            assert product in got
        if count < share * n / 2:
            assert product not in got
    for product, est in got.items():
        assert exact[product] <= est <= exact[product] + share * n / 2


def test_frequent_products_on_many_partitions(spark, t):
    from mercado.plans.sketches import frequent_products

    lines = t.order_lines.repartition(16)
    share = 0.005
    exact = {r[0]: r[1] for r in lines.groupBy("product_id").count().collect()}
    n = sum(exact.values())
    got = {r[0]: r[1] for r in frequent_products(lines, share).collect()}
    assert {p for p, c in exact.items() if c >= share * n} <= set(got)
    assert all(exact[p] <= e <= exact[p] + share * n / 2 for p, e in got.items())


def test_approx_distinct_counts(spark, sample, t):
    rows = t.shop_orders.join(t.buyers, "customer_id")
    exact = {r[0]: (r[1], r[2]) for r in rows.groupBy("customer_state").agg(
        F.count_distinct("order_id"), F.count_distinct("customer_unique_id")).collect()}
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_persons_by_state(spark, sample).collect()}
    assert set(got) == set(exact)
    for state, pair in exact.items():
        for true, est in zip(pair, got[state]):
            assert abs(est - true) <= (2 if true < 40 else 0.05 * true)


def test_approx_delivery_quantiles_ranks(spark, sample, t):
    rows = (t.shop_orders.distinct()
            .where(F.col("order_purchase_timestamp").isNotNull()
                   & F.col("order_delivered_customer_date").isNotNull())
            .join(t.buyers, "customer_id")
            .select("customer_state", ((F.unix_timestamp("order_delivered_customer_date")
                                        - F.unix_timestamp("order_purchase_timestamp")) / 86400)
                    .alias("d")))
    values = defaultdict(list)
    for state, d in rows.collect():
        values[state].append(d)
    for state, orders, p50, p90 in jobs.approx_delivery_quantiles(spark, sample).collect():
        vals = sorted(values[state])
        assert orders == len(vals)
        for q, v in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-6]
            slack = max(1, 0.01 * len(vals))
            assert any(abs(r - target) <= slack for r in ranks)


def test_pagerank_matches_power_iteration(spark, sample, t):
    edges = networks.state_flow_edges(t.order_lines, t.merchants, t.shop_orders, t.buyers).collect()
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    ix = {n: i for i, n in enumerate(nodes)}
    size = len(nodes)
    w = np.zeros((size, size))
    for s, d, weight in edges:
        w[ix[s], ix[d]] += weight
    out = w.sum(axis=1)
    r = np.full(size, 1.0 / size)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0, None] * w[out > 0] / out[out > 0, None]).sum(axis=0)
        r = 0.15 / size + 0.85 * (flow + dangling / size)
    got = {row[0]: row[1] for row in jobs.state_flow_pagerank(spark, sample).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for n in nodes:
        assert abs(got[n] - r[ix[n]]) < 1e-8


def test_components_match_union_find(spark, sample, t):
    pairs = (t.order_lines.select("order_id", "seller_id").distinct()
             .join(t.shop_orders.select("order_id", "customer_id").distinct(), "order_id")
             .join(t.buyers, "customer_id").select("seller_id", "customer_unique_id").distinct()
             .collect())
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for seller, person in pairs:
        a, b = find(("s", seller)), find(("p", person))
        if a != b:
            parent[max(a, b)] = min(a, b)
    sellers = [r[0] for r in t.order_lines.select("seller_id").distinct().collect()]
    groups = defaultdict(set)
    for s in sellers:
        groups[find(("s", s))].add(s)
    expected = {s: min(g) for g in groups.values() for s in g}
    got = {r[0]: (r[1], r[2]) for r in jobs.seller_buyer_components(spark, sample).collect()}
    assert set(got) == set(sellers)
    for s, (component, size) in got.items():
        assert component == expected[s]
        assert size == len(groups[find(("s", s))])


def test_buyer_segments_laws(spark, sample):
    rows = jobs.buyer_segments(spark, sample).collect()
    segments = {r[1] for r in rows}
    assert segments == set(range(5))
    centres = {r[1]: (r[2], r[3], r[4]) for r in rows}
    assert len(rows) == len({r[0] for r in rows})
    assert all(len(set(v)) for v in centres.values())


def test_low_review_model_auc(spark, sample):
    scored = jobs.low_review_risk_model(spark, sample)
    assert scored.where((F.col("p_low") < 0) | (F.col("p_low") > 1)).count() == 0
    assert scored.where(~F.substring("order_id", -1, 1).isin("c", "d", "e", "f")).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_low", labelCol="l").evaluate(
        scored.withColumn("l", F.col("label").cast("double")))
    assert auc >= 0.6


def test_delivery_days_model_beats_mean(spark, sample, t):
    scored = jobs.delivery_days_model(spark, sample)
    o = (t.shop_orders.distinct().where(F.col("order_purchase_timestamp").isNotNull()
                                        & F.col("order_delivered_customer_date").isNotNull())
         .where(~F.substring("order_id", -1, 1).isin("c", "d", "e", "f")))
    mean = o.select(F.avg((F.unix_timestamp("order_delivered_customer_date")
                           - F.unix_timestamp("order_purchase_timestamp")) / 86400)).first()[0]
    mae, base = scored.agg(F.avg(F.abs(F.col("actual") - F.col("predicted"))),
                           F.avg(F.abs(F.col("actual") - F.lit(mean)))).first()
    assert mae < base


def test_run_all_analyses_manifest(spark, sample, t):
    manifest = {r[0]: r[1] for r in jobs.run_all_analyses(spark, sample).collect()}
    expected = {name: df.count() for name, df in pipeline.core_analyses(t).items()}
    assert manifest == expected
    assert spark.table("orders_per_year").count() == expected["yearly_order_growth"]
    assert spark.table("monthly_orders_per_state").count() == expected["state_monthly_orders"]


def test_column_types_of_buyers(spark, sample):
    assert [tuple(r) for r in jobs.column_types(spark, sample).collect()] == [
        (1, "customer_id", "string"), (2, "customer_unique_id", "string"),
        (3, "customer_zip_code_prefix", "bigint"), (4, "customer_city", "string"),
        (5, "customer_state", "string")]
    types = {r[1]: r[2] for r in jobs.column_types(spark, sample, "order_payments").collect()}
    assert types["payment_value"] == "decimal(18,2)"


def test_upsert_in_batches_equals_one_merge(spark, sample, scratch):
    from mercado.sources.upsert import upsert_orders

    orders = read_table(spark, sample, "shop_orders")
    idx = F.col("_metadata.row_index")
    table = os.path.join(scratch, "orders")
    upsert_orders(spark, orders.where(idx < 2000), table, "b1")
    upsert_orders(spark, read_table(spark, sample, "shop_orders").where(idx >= 2000), table, "b2")
    again = upsert_orders(spark, read_table(spark, sample, "shop_orders").where(idx >= 2000), table, "b2")
    once = upsert_orders(spark, read_table(spark, sample, "shop_orders"), os.path.join(scratch, "one"))
    assert again.count() == once.count() == orders.select("order_id").distinct().count()
    assert again.exceptAll(once).count() == 0


def _made_up_reviews(spark, n=600, seed=3):
    """Made-up review rows for the test: positive and negative messages drawn
    from small word pools, with filler words shared by both classes, odd
    casing, accents and padding."""
    from mercado.sources import SCHEMAS

    rng = np.random.default_rng(seed)
    good = ["otimo", "excelente", "recomendo", "perfeito", "chegou rapido", "adorei", "Ótimo"]
    bad = ["péssimo", "defeito", "nao recomendo", "quebrado", "atrasou", "horrivel", "Péssimo"]
    filler = ["produto", "entrega", "loja", "pedido", "o", "a", "muito", "chegou"]
    when = datetime.datetime(2018, 1, 1)
    rows = []
    for i in range(n):
        score = int(rng.choice([1, 2, 3, 4, 5]))
        pool = good if score >= 4 else bad if score <= 2 else good + bad
        words = list(rng.choice(pool, 2)) + list(rng.choice(filler, 3))
        rng.shuffle(words)
        text = "  " + " ".join(words).upper() if i % 7 == 0 else " ".join(words)
        rid = "%032x" % int(rng.integers(0, 2 ** 63)) + "%x" % (i % 16)
        rows.append((rid[-32:], "%032x" % i, score, None, text, when, when))
    rows.append(("f" * 32, "e" * 32, 1, None, None, when, when))
    return spark.createDataFrame(rows, SCHEMAS["order_reviews"])


def test_review_sentiment_runs_on_tables(spark, sample):
    scored = jobs.review_sentiment_model(spark, sample)
    reviews = read_table(spark, sample, "order_reviews")
    expected = (reviews.where(F.col("review_comment_message").isNotNull())
                .select("review_id").distinct().count())
    assert scored.count() == expected
    assert scored.select("review_id").distinct().count() == expected
    assert scored.where((F.col("p_positive") < 0) | (F.col("p_positive") > 1)).count() == 0


def test_recommendations_cover_every_buyer(spark, sample, t):
    recs = jobs.product_recommendations(spark, sample)
    persons = (t.shop_orders.join(t.order_lines, "order_id", "left_semi")
               .join(t.buyers, "customer_id").select("customer_unique_id").distinct())
    assert recs.select("customer_unique_id").distinct().count() == persons.count()
    assert recs.groupBy("customer_unique_id").count().where("count != 10").count() == 0
    assert recs.select("customer_unique_id", "product_id").distinct().count() == recs.count()


def test_address_history_equals_brute_force_on_made_up_rows(spark):
    """Made-up orders and buyers: one person with most of the orders and an
    address that keeps changing, ties in purchase time, a repeated order row,
    an order without a purchase time, and persons with a single order."""
    from mercado.plans.customers import person_address_history
    from mercado.sources import SCHEMAS

    rng = np.random.default_rng(11)
    t0 = datetime.datetime(2018, 1, 1)
    addresses = [(1001, "Sao Paulo", "sp"), (1001, "são  paulo", "SP "), (2002, "Rio", "RJ")]
    buyers, orders, truth = [], [], defaultdict(list)
    for c in range(40):
        person = "hot" if c < 30 else f"p{c}"
        zip_code, city, state = addresses[int(rng.integers(0, 3))]
        buyers.append((f"c{c:03d}", person, zip_code, city, state))
        for k in range(int(rng.integers(1, 4))):
            oid = f"o{c:03d}{k}"
            when = t0 + datetime.timedelta(hours=int(rng.integers(0, 50)))
            orders.append((oid, f"c{c:03d}", "delivered", when, None, None, None, t0))
            truth[person].append((when, oid, (zip_code, " ".join(city.lower().replace("ã", "a").split()),
                                              state.strip().upper())))
    orders.append(orders[0])
    orders.append(("onull", "c000", "created", None, None, None, None, t0))
    got = person_address_history(spark.createDataFrame(orders, SCHEMAS["shop_orders"]),
                                 spark.createDataFrame(buyers, SCHEMAS["buyers"])).collect()
    expected = []
    for person in sorted(truth):
        rows = sorted(truth[person])
        versions = []
        for when, _, address in rows:
            if versions and versions[-1][1] == address:
                versions[-1][2] += 1
            else:
                versions.append([when, address, 1])
        for i, (when, address, n) in enumerate(versions):
            last = i == len(versions) - 1
            expected.append((person, i + 1, when, None if last else versions[i + 1][0],
                             *address, n, last))
    assert [tuple(r) for r in got] == expected


def test_persons_with_one_seller_are_not_in_the_graph(spark, t, monkeypatch):
    seen, real = [], networks.connected_components
    monkeypatch.setattr(networks, "connected_components", lambda edges: seen.append(edges) or real(edges))
    found = networks.seller_buyer_components(t.order_lines, t.shop_orders, t.buyers)
    sellers = {r.seller_id for r in found.collect()}
    assert {x for edge in seen[0].collect() for x in edge} <= sellers
