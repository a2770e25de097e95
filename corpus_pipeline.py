"""From raw documents to packed training sequences, stage by stage.

``run`` applies ``STAGES`` to the ``documents`` table of a folder.  Every stage
takes (spark, documents, folder) and returns a DataFrame that is written as Parquet
and read again for the next one.  All but the last return the columns of
``documents``: ``doc_id``, ``text``, ``lang`` and whatever else the table has.

Documents are named by ``doc_id``.  Rows with a NULL id can't be dropped by it and
stay; rows that share an id go or stay together.  NULL texts have no letters, so the first
stage drops them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm import decontamination, language, line_dedup, packing, shingle_join
from mercado.llm.jobs import read
from mercado.llm.tokens import tokenizer_file
from mercado.session import new_run_folder


def keep_languages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the languages that documents name."""
    found = language.identify(documents.select("doc_id", "text"), language.fit(documents))
    rejected = found.filter("lang_rejected").select("doc_id").distinct()
    return documents.join(rejected, "doc_id", "left_anti").select(*documents.columns)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat earlier ones, and documents left without words."""
    return line_dedup.without_repeated_lines(documents)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every group of near duplicates.  A NULL id comes first."""
    groups = shingle_join.near_duplicate_groups(documents, new_run_folder(spark, "near_duplicates"))
    first = F.col("component_id").eqNullSafe(F.col("doc_id"))
    copies = groups.filter(F.col("doc_id").isNotNull() & ~first).select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    leaks = decontamination.find_leaks(documents, read(spark, folder, "benchmark"))
    return decontamination.remove_leaks(documents, leaks)


def pack_sequences(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents left, packed into sequences."""
    return packing.pack(documents, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", keep_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the ``documents`` of ``folder``; returns the packed sequences."""
    rows, target = read(spark, folder, "documents"), new_run_folder(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, rows, folder).write.parquet(os.path.join(target, name))
        rows = spark.read.parquet(os.path.join(target, name))
    return rows
