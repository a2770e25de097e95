"""Streaming reads of the order tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mercado.sources import SCHEMAS
from mercado.sources.fs import exists


def read_stream(spark: SparkSession, folder: str, table: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream ``table`` from ``folder``: the folder ``<folder>/<table>.parquet``
    when it is a directory of arriving files, else the file of that name in
    ``folder``.  Rows carry ``_metadata`` (file path, row index) for ordering."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = os.path.join(folder, f"{table}.parquet")
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if exists(spark, path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def run_to_end(writer, checkpoint: str) -> None:
    """Process everything available now from the saved progress, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
