"""Keyed tables that are merged into, not overwritten.

A ``VersionedTable`` is split into parts by a value of its rows, such as a date
or a hash of the key.  A commit writes the parts that a batch touches to a new
folder ``v=<n>`` and then ``_commits/<n>``, which names the folder of every
part; files of other parts stay as they are.  A crash mid-write leaves no
marker, so readers never see a partial state.  Every commit records the batch
ids it applied, so replaying a batch is a no-op.

A ``PartedLog`` keeps rows that are only ever added, split in the same way.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from mercado.sources import fs

#: Parts of a table that is split by a hash of its key.
KEY_PARTS = 32


def input_order(df: DataFrame) -> Column:
    """A sortable position of each row of a table: file path, then row index
    within the file (Parquet sources only)."""
    return F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index"))


def arrival_order(df: DataFrame) -> Column:
    """A sortable position of each row of a stream: when its file arrived, then
    the file's path and the row index within it."""
    return F.struct(F.col("_metadata.file_modification_time"), F.col("_metadata.file_path"),
                    F.col("_metadata.row_index"))


def key_part(*keys: str, parts: int = KEY_PARTS) -> Column:
    """The part of a row in a table split by a hash of ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts))


def parts_of(rows: DataFrame, part: Column) -> list[str]:
    """The parts that ``rows`` fall into: at most as many as the table has."""
    return [r[0] for r in rows.select(_named(part)).distinct().collect()]


def _named(part: Column) -> Column:
    return F.coalesce(part.cast("string"), F.lit("none")).alias("part")


def _dealt_by_part(rows: DataFrame) -> DataFrame:
    """``rows`` with those of one ``part`` side by side, so that few tasks write to it;
    large parts take several tasks.  Only adaptive execution follows a rebalance hint, and
    stateful streams run without it."""
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return rows.hint("rebalance", "part")
    return rows.repartitionByRange("part", F.xxhash64(*rows.columns))


class VersionedTable:
    """A table at ``path`` whose states are versioned and committed.

    ``schema`` fixes the columns of every state, including the empty table
    before the first commit.  ``part`` gives a row's part: a number or a date.
    Large parts are written by several tasks; ``writers`` is for many small parts
    instead, which it spreads over so many tasks."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, part: Column | None = None,
                 writers: int | None = None):
        self.writers = writers
        self.spark, self.path, self.schema = spark, path, schema
        self.part = F.lit(0) if part is None else part

    def _state(self) -> dict:
        commits = [n for n in fs.list_names(self.spark, os.path.join(self.path, "_commits")) if n.isdigit()]
        if not commits:
            return {"version": 0, "batches": [], "parts": {}, "note": None}
        return json.loads(fs.read_text(self.spark, os.path.join(self.path, "_commits", max(commits))))

    def applied_batches(self) -> set[str]:
        return set(self._state()["batches"])

    def note(self) -> str | None:
        """What the last commit noted beside its rows."""
        return self._state()["note"]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The current rows, or those of some ``parts`` only."""
        folders = self._state()["parts"]
        chosen = folders if parts is None else [p for p in parts if p in folders]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *[os.path.join(self.path, folders[p], f"part={p}") for p in chosen])

    def commit(self, df: DataFrame, batch: str | None = None, note: str | None = None) -> DataFrame:
        """Replace the parts that ``df`` has rows of and make that state current."""
        state = self._state()
        version = f"{state['version'] + 1:08d}"
        folder = os.path.join(self.path, f"v={version}")
        rows = df.select(*self.schema.fieldNames(), _named(self.part))
        rows = rows.repartition(self.writers, "part") if self.writers else _dealt_by_part(rows)
        rows.write.mode("overwrite").partitionBy("part").parquet(folder)
        written = [n.removeprefix("part=") for n in fs.list_names(self.spark, folder) if n.startswith("part=")]
        state = {"version": state["version"] + 1,
                 "batches": sorted({*state["batches"], *([batch] if batch else [])}),
                 "parts": state["parts"] | {p: f"v={version}" for p in written}, "note": note}
        fs.write_text(self.spark, os.path.join(self.path, "_commits", version), json.dumps(state))
        return self.read()


class PartedLog:
    """Rows at ``path`` that batches add to, in folders ``part=<p>/batch=<id>``.

    Adding a batch again replaces the rows it added before."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, part: Column):
        self.spark, self.path, self.schema, self.part = spark, path, schema, part

    def add(self, rows: DataFrame, batch: str) -> None:
        named = rows.select(*self.schema.fieldNames(), _named(self.part), F.lit(batch).alias("batch"))
        (_dealt_by_part(named).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("part", "batch").parquet(self.path))

    def read(self, parts: Iterable[str] | None = None, without: str | None = None) -> DataFrame:
        """All rows, or those of some ``parts``; ``without`` leaves out a batch."""
        known = {n.removeprefix("part=") for n in fs.list_names(self.spark, self.path) if n.startswith("part=")}
        chosen = known if parts is None else known.intersection(parts)
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        folders = StructType([*self.schema.fields, StructField("part", StringType()), StructField("batch", StringType())])
        rows = self.spark.read.schema(folders).option("basePath", self.path).parquet(
            *[os.path.join(self.path, f"part={p}") for p in sorted(chosen)])
        return (rows if without is None else rows.where(F.col("batch") != without)).select(*self.schema.fieldNames())

    def add_new(self, rows: DataFrame, keys: list[str], batch: str) -> None:
        """Add the rows whose ``keys`` no earlier batch has added, one for each."""
        earlier = self.read(parts_of(rows, self.part), without=batch).select(*keys)
        self.add(rows.dropDuplicates(keys).join(earlier, keys, "left_anti"), batch)


def latest_per_key(rows: DataFrame, key, order: Column) -> DataFrame:
    """For each non-NULL ``key`` (a column name or a list of them) the row
    with the largest ``order``.

    ``max_by`` is a partial aggregate: each task keeps one candidate per key
    before the shuffle, so a key with a huge number of rows costs no more
    than one row per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = list(rows.columns)
    best = F.max_by(F.struct(*cols), order)
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    return (rows.where(present).groupBy(*keys).agg(best.alias("_row"))
            .select(*[F.col(f"_row.{c}").alias(c) for c in cols]))


def merge_latest(table: VersionedTable, updates: DataFrame, key: str, order: Column,
                 batch: str | None = None) -> DataFrame:
    """Merge ``updates`` into ``table``: per key the last update in ``order``
    replaces the stored row; keys without updates keep theirs.  A ``batch``
    already applied is skipped."""
    if batch is not None and batch in table.applied_batches():
        return table.read()
    cols = table.schema.fieldNames()
    incoming = updates.select(*cols, F.struct(F.lit(1).alias("tier"), order.alias("at"))
                              .alias("_pos"))
    at_type = incoming.schema["_pos"].dataType["at"].dataType
    stored = table.read(parts_of(updates, table.part)).select(*cols, F.struct(F.lit(0).alias("tier"),
                                                 F.lit(None).cast(at_type).alias("at"))
                                 .alias("_pos"))
    merged = latest_per_key(stored.unionByName(incoming), key, F.col("_pos")).select(*cols)
    return table.commit(merged, batch)


def upsert_orders(spark: SparkSession, updates: DataFrame, table_path: str,
                  batch: str | None = None) -> DataFrame:
    """Merge order rows (read from Parquet, in file order) into the order
    table at ``table_path``; returns the table after the merge."""
    from mercado.sources.schemas import SCHEMAS

    table = VersionedTable(spark, table_path, SCHEMAS["shop_orders"], key_part("order_id"))
    return merge_latest(table, updates, "order_id", input_order(updates), batch)
