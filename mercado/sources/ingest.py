"""Loading raw tables: repeated rows, invalid rows, broken references.

``ingest_raw_tables`` reads each source with its declared schema, collapses
exact repeats, moves invalid rows to a quarantine table with their reasons and
writes the clean tables and a load report.  Each table is grouped once by all
of its columns (NULL equal to NULL); that grouped table is written and read
back, so the clean table, the quarantine table and the report all come from
one materialised pass and the source is read only once.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.sources.schemas import KEYS, REQUIRED, SCHEMAS, TABLES
from mercado.sources.tables import read_table

# Amount columns that must not be negative, per table.
NON_NEGATIVE = {
    "order_payments": ("payment_value",),
    "order_lines": ("price", "freight_value"),
}
REVIEW_SCORES = (1, 5)


def rejection_reasons(name: str) -> F.Column:
    """Comma-separated reasons a row of table ``name`` is invalid; NULL when
    the row is valid."""
    checks = [F.when(F.col(REQUIRED[name]).isNull(), F.lit(f"{REQUIRED[name]}_null"))]
    for col in NON_NEGATIVE.get(name, ()):
        checks.append(F.when(F.col(col) < 0, F.lit(f"{col}_negative")))
    if name == "order_reviews":
        lo, hi = REVIEW_SCORES
        checks.append(F.when(~F.col("review_score").between(lo, hi), F.lit("review_score_range")))
    joined = F.concat_ws(",", *checks)
    return F.when(joined != "", joined)


def _grouped(df: DataFrame) -> DataFrame:
    """Distinct rows with the number of copies of each."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))


def ingest_table(spark: SparkSession, df: DataFrame, name: str, out: str) -> DataFrame:
    """Load one table into ``out``; returns its one-row load report."""
    staged_path = os.path.join(out, "_staged", name)
    (_grouped(df).withColumn("_reason", rejection_reasons(name))
     .write.mode("overwrite").parquet(staged_path))
    staged = spark.read.parquet(staged_path)
    cols = list(SCHEMAS[name].fieldNames())
    staged.where(F.col("_reason").isNull()).select(*cols).write.mode("overwrite").parquet(
        os.path.join(out, "clean", name))
    (staged.where(F.col("_reason").isNotNull())
     .select(*cols, F.col("_reason").alias("reason"), F.col("_copies").alias("copies"))
     .write.mode("overwrite").parquet(os.path.join(out, "quarantine", name)))
    return staged.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_read"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
        F.count("_reason").alias("rows_rejected"),
    ).withColumn("rows_written",
                 F.col("rows_read") - F.col("repeated_rows") - F.col("rows_rejected"))


def ingest_raw_tables(spark: SparkSession, folder: str, out: str,
                      names=TABLES) -> DataFrame:
    """Load every source table of ``folder`` into ``out`` (``clean/<table>``,
    ``quarantine/<table>``) and write the load report to ``out/load_report``;
    returns the report."""
    reports = [ingest_table(spark, read_table(spark, folder, n), n, out) for n in names]
    report_path = os.path.join(out, "load_report")
    reduce(DataFrame.unionByName, reports).coalesce(1).write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path).orderBy("table_name")


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, exact repeats, key values held by two or more
    distinct rows (NULL for a table without a key) and the most copies of
    one row."""
    reports = []
    for name, df in tables.items():
        grouped = _grouped(df)
        keys = KEYS.get(name, ())
        if keys:
            conflicting = (grouped.groupBy(*keys).agg(F.count("*").alias("_n"))
                           .where(F.col("_n") >= 2).select(F.count("*"))).scalar()
        else:
            conflicting = F.lit(None).cast("long")
        reports.append(grouped.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
            F.max("_copies").cast("long").alias("max_copies"),
        ).withColumn("conflicting_keys", conflicting)
         .select("table_name", "rows", "repeated_rows", "conflicting_keys", "max_copies"))
    return reduce(DataFrame.unionByName, reports).orderBy("table_name")


# Every reference between the order tables: (relation, referring table,
# referring column, referenced table, referenced column).
RELATIONS = (
    ("orders_to_buyers", "shop_orders", "customer_id", "buyers", "customer_id"),
    ("payments_to_orders", "order_payments", "order_id", "shop_orders", "order_id"),
    ("lines_to_orders", "order_lines", "order_id", "shop_orders", "order_id"),
    ("reviews_to_orders", "order_reviews", "order_id", "shop_orders", "order_id"),
    ("lines_to_merchants", "order_lines", "seller_id", "merchants", "seller_id"),
    ("lines_to_products", "order_lines", "product_id", "catalog_products", "product_id"),
    ("buyers_to_zips", "buyers", "customer_zip_code_prefix", "zip_locations",
     "geolocation_zip_code_prefix"),
    ("merchants_to_zips", "merchants", "seller_zip_code_prefix", "zip_locations",
     "geolocation_zip_code_prefix"),
)


def orphan_rows(tables: dict[str, DataFrame], relation: str) -> DataFrame:
    """Rows of the referring table whose non-NULL reference has no match."""
    _, src, col, dst, key = next(r for r in RELATIONS if r[0] == relation)
    targets = tables[dst].select(F.col(key).alias("_key")).distinct()
    refs = tables[src].where(F.col(col).isNotNull())
    return refs.join(targets, refs[col] == targets["_key"], "left_anti")


def referential_integrity_report(tables: dict[str, DataFrame],
                                 quarantine: str | None = None) -> DataFrame:
    """Per relation: rows checked, orphan rows and NULL references.  With
    ``quarantine`` the orphan rows of each relation are written to
    ``quarantine/<relation>`` and counted from there."""
    reports = []
    for relation, src, col, _dst, _key in RELATIONS:
        orphans = orphan_rows(tables, relation)
        if quarantine is not None:
            path = os.path.join(quarantine, relation)
            orphans.write.mode("overwrite").parquet(path)
            orphans = tables[src].sparkSession.read.parquet(path)
        counted = tables[src].agg(F.count("*").alias("rows_checked"),
                                  F.count(F.when(F.col(col).isNull(), 1)).alias("null_refs"))
        reports.append(counted.select(
            F.lit(relation).alias("relation"), "rows_checked",
            orphans.select(F.count("*")).scalar().alias("orphan_rows"), "null_refs"))
    return reduce(DataFrame.unionByName, reports).orderBy("relation")
