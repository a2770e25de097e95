"""Large totals, odd spellings, raw CSV text, long chains and hot months."""

import datetime as dt
import glob
from decimal import Decimal

from pyspark.sql import functions as F

from mercado.functions import rounded_quotient
from mercado.operators.components import connected_components
from mercado.plans.pipeline import write_order_fact_table
from mercado.sources.tables import read_csv_table


def test_quotients_of_huge_totals(spark):
    row = spark.range(1).select(
        rounded_quotient(F.lit(10**18), F.lit(3 * 10**17), places=2, scale=100).alias("q"),
        rounded_quotient(F.lit(-5), F.lit(1000), places=2).alias("tie")).first()
    assert (row.q, row.tie) == (333.33, -0.01)


def test_csv_text_with_breaks_and_quotes(spark, tmp_path):
    """A made-up review with a line break, quotes and a comma in its message."""
    path = tmp_path / "order_reviews.csv"
    path.write_text('review_id,order_id,review_score,review_comment_message\n'
                    'r1,o1,5,"good,\nsaid ""she"""\nr2,o2,1,bad\n')
    rows = read_csv_table(spark, str(path), "order_reviews").orderBy("review_id").collect()
    assert [(r.review_score, r.review_comment_message) for r in rows] == [(5, 'good,\nsaid "she"'), (1, "bad")]


def test_components_of_a_long_chain(spark):
    chain = [(f"n{i:04}", f"n{i + 1:04}") for i in range(600)]
    edges = spark.createDataFrame(chain + [("x", "y"), ("y", "x"), ("z", "z"), (None, "a")], "u string, v string")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert len(found) == 603 and {found[n] for n in found if n[0] == "n"} == {"n0000"}
    assert found["x"] == found["y"] == "x"


def test_large_month_is_written_by_several_tasks(spark, scratch):
    day = dt.date(2020, 1, 1)
    facts = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 256).alias("order_id"),
                                        F.lit(day).alias("purchase_month")).repartition(8)
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "2m")
    try:
        write_order_fact_table(facts, f"{scratch}/facts")
    finally:
        spark.conf.set(key, before)
    assert len(glob.glob(f"{scratch}/facts/purchase_month=2020-01-01/*.parquet")) > 1
