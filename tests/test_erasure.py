"""Erasing persons removes their rows from every table and no others."""

import os

from mercado.plans.erasure import ERASED_TABLES, erase_inactive_persons, split_by_keys
from mercado.sources import Tables
from mercado.sources.csv_load import rows_differing


def test_rows_removed_and_written_add_up(spark, data_root, scratch):
    tables = Tables(spark, os.path.join(data_root, "sf0.001"))
    tables = {name: tables[name] for name in ERASED_TABLES}
    receipts = erase_inactive_persons(tables, scratch + "/out", days=200)
    assert receipts.count() > 10
    for name in ERASED_TABLES:
        left = spark.read.parquet(f"{scratch}/out/tables/{name}")
        removed = receipts.agg({name: "sum"}).first()[0]
        assert tables[name].count() == left.count() + removed
        # What is written was all there before, so only the removed rows differ.
        assert rows_differing(tables[name], left).first()[0] == removed
    again = erase_inactive_persons({n: spark.read.parquet(f"{scratch}/out/tables/{n}") for n in ERASED_TABLES},
                                   scratch + "/again", days=200)
    assert again.count() == 0


def test_rows_that_surely_stay_are_told_apart(spark):
    """Made-up keys, one NULL and one repeated."""
    rows = spark.range(5000).selectExpr("CAST(id AS string) AS k", "id").union(spark.createDataFrame([(None, 1), ("7", 2)], "k string, id long"))
    may_go, stay = split_by_keys(rows, spark.range(100).selectExpr("CAST(id AS string) AS k"), "k")
    assert may_go.filter("k < 100").count() == 101 and may_go.count() < 110
    assert may_go.count() + stay.count() == 5002 and stay.filter("k IS NULL").count() == 1
