"""Corpus jobs: each takes (spark, folder) and returns a DataFrame.

The folder holds Parquet tables: ``documents`` (``doc_id``, ``text``, ``lang``),
``labels`` (``doc_id``, ``toxic``), ``embeddings`` (``vec_id``, ``embedding``),
``pages`` (``page_id``, ``url``, ``html``) and ``benchmark`` (``item_id``, ``text``).
Tokenizer files are looked up in ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercado.llm import (
    archive, collocations, decontamination, language, line_dedup, packing, repeated_passages, shingle_join,
    token_counts, token_files, toxicity,
)
from mercado.llm.neighbours import PermutationIndex
from mercado.llm.tokens import tokenizer_file
from mercado.session import new_run_folder


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{table}.parquet"))


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").select("doc_id", "toxic")
    held_out = _held_out(4, 2)
    model = toxicity.fit(documents, labels.filter(~held_out))
    return (toxicity.score_texts(documents, model, threshold=0.3)
            .select("doc_id", held_out.alias("held_out"), "score", "predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    embeddings = read(spark, folder, "embeddings").select("vec_id", "embedding")
    return PermutationIndex(embeddings).search(embeddings.filter(F.col("vec_id") % 20 == 0), k=20)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from two thirds of those that name one."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _held_out(3, 1)
    model = language.fit(documents.filter(~held_out))
    return language.identify(documents.drop("lang"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_rejected")


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and describe what reading them gives."""
    target = new_run_folder(spark, "token_files")
    token_files.write_token_files(
        read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), target, end_id=0)
    return token_files.read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(
        read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=1024)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and describe the records that reading gives back."""
    target = new_run_folder(spark, "page_archive")
    archive.write_archive(read(spark, folder, "pages"), target, date="2024-01-01T00:00:00Z", least_shared=1000)
    return archive.read_records(spark, target).select(
        "page_id", F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", "refers_to")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of up to 4096 tokens from all documents, written by length."""
    packed = packing.pack(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2, longest=4096)
    packed = packing.write_buckets(packed, new_run_folder(spark, "packed_documents"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    target = new_run_folder(spark, "near_duplicates")
    return shingle_join.near_duplicate_groups(read(spark, folder, "documents"), target, width=4, percent=85)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line."""
    return line_dedup.without_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def strongest_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations.collocations(read(spark, folder, "documents"), new_run_folder(spark, "collocations"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    kept = repeated_passages.remove_repeated_passages(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "text")
