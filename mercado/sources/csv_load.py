"""Loading CSV exports without losing or changing a value.

An export is a folder of CSV files with a header line.  Every field is read as text
and converted to its declared type.  A record with a value that doesn't fit, or with
too few or too many fields, goes to a quarantine table with its reason; the load
goes on.  ``load_report`` then compares a loaded table with its source.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from mercado.sources.schemas import SCHEMAS

#: Exports double quotes, write nothing for NULL and "" for empty text.  The reader
#: takes text that equals ``nullValue`` for NULL, so that is a code point without a character.
CSV_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": "\ufdd0", "emptyValue": ""}
_BROKEN = "_broken_record"


def _fits(text: Column, kind) -> Column:
    """Whether a field has a value of the type, with no digit lost."""
    value = text.try_cast(kind)
    if isinstance(kind, DecimalType):
        return value.isNotNull() & (value == text.try_cast(DecimalType(38, 18)))
    return value.isNotNull()


class LoadedTable:
    """A loaded table: ``rows``, below ``part=loaded``, and the ``quarantine``, below
    ``part=quarantine``, with the ``record`` (JSON of all fields) and the ``reason``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        everything = [*schema.fields, *(StructField(c, StringType()) for c in ("record", "reason", "part"))]
        rows = spark.read.schema(StructType(everything)).parquet(path)
        self.rows = rows.filter("part = 'loaded'").select(*schema.fieldNames())
        self.quarantine = rows.filter("part = 'quarantine'").select("record", "reason")


def load_csv_table(spark: SparkSession, path: str, name: str, out: str) -> LoadedTable:
    """Load the export of table ``name`` at ``path`` into ``out/<name>``.

    Columns are matched by the names in the header; others are ignored and missing
    ones are NULL.  The reason names the fields that don't fit, or is ``fields`` if
    their number is wrong."""
    schema = SCHEMAS[name]
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    text = StructType([StructField(c, StringType()) for c in [*header, _BROKEN]])
    # Quoted text may hold line breaks.
    raw = (spark.read.options(**CSV_OPTIONS).option("multiLine", True)
           .option("columnNameOfCorruptRecord", _BROKEN).schema(text).csv(path))
    known = [f for f in schema.fields if f.name in header]
    reasons = [F.when(F.col(_BROKEN).isNotNull(), F.lit("fields"))]
    reasons += [F.when(F.col(f.name).isNotNull() & ~_fits(F.col(f.name), f.dataType), F.lit(f.name))
                for f in known if not isinstance(f.dataType, StringType)]
    values = [(F.col(f.name).try_cast(f.dataType) if f in known else F.lit(None).cast(f.dataType)).alias(f.name)
              for f in schema.fields]
    reason = F.concat_ws(",", *reasons)
    record = F.when(reason != "", F.to_json(F.struct(*[F.col(f"`{c}`") for c in text.fieldNames()])))
    target = os.path.join(out, name)
    (raw.select(*values, record.alias("record"), reason.alias("reason"),
                F.when(reason != "", "quarantine").otherwise("loaded").alias("part"))
     .write.partitionBy("part").parquet(target))
    return LoadedTable(spark, target, schema)


def row_print(columns: list[str]) -> list[Column]:
    """128 bits that tell rows apart, NULL from empty text too."""
    parts = [c for name in columns for c in (F.col(name).isNull(), F.col(name))]
    return [F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(1), *parts).alias("h2")]


def rows_differing(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row with ``rows_differing``: how many rows either table holds in excess of
    the other, repeats counted.  Only row prints are shuffled, not rows."""
    side = lambda rows, sign: rows.select(*row_print(a.columns), F.lit(sign).cast("long").alias("sign"))
    return (side(a, 1).union(side(b, -1)).groupBy("h1", "h2").agg(F.sum("sign").alias("excess"))
            .agg(F.coalesce(F.sum(F.abs("excess")), F.lit(0)).alias("rows_differing")))


def load_report(tables: dict[str, tuple[DataFrame, LoadedTable]]) -> DataFrame:
    """Per table, given as its source and the loaded one: rows loaded and rejected, NULLs
    and characters of the loaded table, and how many rows differ from the source."""
    reports = []
    for name, (source, loaded) in tables.items():
        rows, fields = loaded.rows, loaded.rows.schema.fields
        total = lambda parts: F.coalesce(F.sum(reduce(Column.__add__, parts, F.lit(0).cast("long"))), F.lit(0))
        reports.append(rows.agg(
            F.lit(name).alias("table_name"), F.count("*").alias("rows_loaded"),
            total([F.col(f.name).isNull().cast("long") for f in fields]).alias("null_values"),
            total([F.coalesce(F.char_length(f.name), F.lit(0)) for f in fields
                   if isinstance(f.dataType, StringType)]).alias("text_chars"))
            .withColumn("rows_rejected", loaded.quarantine.select(F.count("*")).scalar())
            .withColumn("rows_differing", rows_differing(source.select(*rows.columns), rows).scalar()))
    return reduce(DataFrame.union, reports).select(
        "table_name", "rows_loaded", "rows_rejected", "null_values", "text_chars", "rows_differing")
