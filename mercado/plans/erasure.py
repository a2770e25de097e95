"""Erasing persons who haven't bought anything for a long time."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERSON = "customer_unique_id"
#: Tables in the order of the receipt's columns, with the column that leads to a person.
ERASED_TABLES = {"buyers": PERSON, "shop_orders": "customer_id", "order_payments": "order_id", "order_lines": "order_id",
                 "order_reviews": "order_id", "partner_sales": PERSON, "partner_reviews": "sale_id"}


#: Hash cells that tell which keys may be erased: a bitmap of 16 MB at most.
_CELLS = 1 << 27


def last_purchases(tables: dict[str, DataFrame]) -> DataFrame:
    """Each ``customer_unique_id`` with ``last_active``, the time of the last purchase."""
    bought = (tables["shop_orders"].select("customer_id", F.col("order_purchase_timestamp").alias("at"))
              .join(tables["buyers"].select("customer_id", PERSON), "customer_id").select(PERSON, "at")
              .union(tables["partner_sales"].select(PERSON, "sold_at")))
    return bought.groupBy(PERSON).agg(F.max("at").alias("last_active"))


def inactive_persons(last: DataFrame, days: int = 365) -> DataFrame:
    """Those of ``last_purchases`` whose last purchase lies more than ``days`` times 24 hours
    before the latest of all.  Persons without a purchase time aren't among them."""
    limit = last.select(F.max("last_active") - F.make_dt_interval(F.lit(days))).scalar()
    return last.filter(F.col("last_active") < limit)


def split_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``key`` may be among ``keys``, and those whose key surely isn't.
    A bitmap of hash cells goes to all tasks, so neither rows nor keys are shuffled."""
    cell = F.pmod(F.xxhash64(key), F.lit(_CELLS))
    bitmaps = (keys.select(cell.alias("cell")).groupBy(F.bitmap_bucket_number("cell").alias("_bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("_bits")))
    place = F.bitmap_bit_position(cell)
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    held = F.coalesce(F.call_function("getbit", byte, F.pmod(place, F.lit(8)).cast("int")) == 1, F.lit(False))
    marked = (rows.withColumn("_bucket", F.bitmap_bucket_number(cell)).join(F.broadcast(bitmaps), "_bucket", "left")
              .withColumn("_held", held & F.col(key).isNotNull()))
    return marked.filter("_held").select(*rows.columns), marked.filter("NOT _held").select(*rows.columns)


def erase_inactive_persons(tables: dict[str, DataFrame], out: str, days: int = 365) -> DataFrame:
    """Write all tables to ``out/tables`` without the rows of inactive persons, and a receipt
    for each of them, which is returned: how many rows went from each table.

    A person's rows are those of their customer ids and of the orders and partner sales
    made with them.  All other rows stay as they are, repeats included."""
    spark = tables["buyers"].sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(os.path.join(out, name))
        return spark.read.parquet(os.path.join(out, name))

    persons = written(inactive_persons(written(last_purchases(tables), "last_purchases"), days), "persons")
    names = persons.select(PERSON)
    customers = written(tables["buyers"].join(names, PERSON).select("customer_id", PERSON).distinct(), "keys/customer_id")
    keys = {
        PERSON: names,
        "customer_id": customers,
        "order_id": written(tables["shop_orders"].join(customers, "customer_id").select("order_id", PERSON).distinct(), "keys/order_id"),
        "sale_id": written(tables["partner_sales"].join(names, PERSON).select("sale_id", PERSON).distinct(), "keys/sale_id"),
    }
    removed = []
    for name, key in ERASED_TABLES.items():
        rows, staying = split_by_keys(tables[name], keys[key], key)
        (staying.union(rows.join(keys[key], key, "left_anti").select(*rows.columns))
         .write.parquet(os.path.join(out, "tables", name)))
        counts = rows.select(key).join(keys[key], key).groupBy(PERSON).agg(F.count("*").alias("rows"))
        removed.append(counts.select(PERSON, F.lit(name).alias("table"), "rows"))
    total = lambda name: F.coalesce(F.sum(F.when(F.col("table") == name, F.col("rows"))), F.lit(0)).alias(name)
    receipts = reduce(DataFrame.union, removed).groupBy(PERSON).agg(*map(total, ERASED_TABLES))
    return written(persons.join(receipts, PERSON).select(PERSON, "last_active", *ERASED_TABLES), "receipts")
