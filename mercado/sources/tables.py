"""Loading the order tables.

A data folder holds one ``<table>.parquet`` file or directory per table, or
one ``<table>.csv`` file or directory for raw exports.  Every table is read
with its declared schema; CSV is read as text by header name and cast, since
an export may hold more columns, in any order, than the analyses use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mercado.sources.schemas import SCHEMAS, TABLES


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{fmt}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from ``folder`` with its declared schema (``FROM table``)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a raw CSV export of ``name``: header names select the declared
    columns, which are then cast to their declared types.  Extra columns are
    ignored; a missing declared column is NULL."""
    header = spark.read.option("header", True).csv(path).columns
    # Quoted text may hold line breaks, and quotes inside it are doubled.
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    text = StructType([StructField(c, StringType(), True) for c in header])
    raw = reader.schema(text).csv(path)
    cols = []
    for field in SCHEMAS[name].fields:
        source = F.col(f"`{field.name}`") if field.name in header else F.lit(None)
        cols.append(source.cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def csv_ingest(spark: SparkSession, folder: str, names=TABLES) -> dict[str, DataFrame]:
    """Load every ``<table>.csv`` of a raw export folder as typed DataFrames."""
    return {n: read_csv_table(spark, table_path(folder, n, "csv"), n) for n in names}


class Tables:
    """The order tables of one data folder, read on first use.

    ``Tables(spark, folder).shop_orders`` is the declared-schema scan of
    ``folder/shop_orders.parquet``; each table is read once per instance.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def column_types(spark: SparkSession, table: DataFrame) -> DataFrame:
    """Columns of a loaded table in declared order with Spark SQL type names."""
    rows = [(i + 1, f.name, f.dataType.simpleString())
            for i, f in enumerate(table.schema.fields)]
    return spark.createDataFrame(rows, "position bigint, column_name string, data_type string")


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the session view ``name`` and read it back."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
