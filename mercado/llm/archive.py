"""A content-addressed WARC archive of web pages.

An archive folder holds two Parquet tables:

* ``payloads`` has every distinct payload once, under its SHA-256 address;
* ``headers`` has the exact header of every record and the payload's address.

Joining them gives back the records of a WARC file.  Of records that share a
payload of at least ``least_shared`` bytes, the one with the largest page id is
a response and the others are revisits that name it; revisits have no block.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(date: str) -> Column:
    """The header of a record, up to and with the empty line after it."""
    revisit = F.col("refers_to").isNotNull()
    record_id = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    # A line break inside a URL would end its header line.
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.coalesce("page_id", F.lit("none")))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
        F.when(revisit, F.lit(f"WARC-Profile: {_PROFILE}")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("refers_to")))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))),
    ]
    return F.encode(F.concat(F.concat_ws(_LINE, *lines), F.lit(_LINE * 2)), "UTF-8")


def write_archive(pages: DataFrame, folder: str, date: str, least_shared: int = 1000) -> None:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) in ``folder``,
    which must be new and on shared storage.

    ``date`` is the WARC-Date of all records.  NULL html is an empty payload and
    a NULL URL an empty one.  Rows that share a page id stay separate records.
    Other columns are ignored."""
    spark = pages.sparkSession
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", html.alias("payload"))
    facts = rows.select(
        "page_id", "url", F.sha2("payload", 256).alias("address"),
        F.sha1("payload").alias("payload_digest"), F.length("payload").cast("long").alias("payload_bytes"))

    # The largest page id of each payload; copies meet in partial aggregates first.
    keepers = facts.groupBy("address").agg(F.max("page_id").alias("keeper"))
    shared = (F.col("payload_bytes") >= least_shared) & (F.col("page_id") != F.col("keeper"))
    (facts.join(keepers, "address")
     .withColumn("refers_to", F.when(shared, F.col("keeper")))
     .select("page_id", "address", _header(date).alias("header"))
     .write.parquet(os.path.join(folder, "headers")))

    # Only the keeper's copy is stored; rows repeated in full meet under its key.
    key = lambda page: F.coalesce(page, F.lit(-1 << 63)).alias("keeper")
    (rows.select(key(F.col("page_id")), F.sha2("payload", 256).alias("address"), "payload")
     .join(keepers.select(key(F.col("keeper")), "address"), ["keeper", "address"], "left_semi")
     .dropDuplicates(["keeper", "address"]).select("address", "payload")
     .write.option("compression", "zstd").parquet(os.path.join(folder, "payloads")))


def _field(name: str) -> Column:
    found = F.regexp_extract(F.decode("header", "UTF-8"), rf"\r\n{name}: ([^\r]*)\r\n", 1)
    return F.when(found != "", found)


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: ``page_id``, ``record_type``, ``refers_to``,
    ``payload`` (the page's full payload, also for revisits) and ``record``, the
    bytes of the record as a WARC file has them.

    A payload that no longer matches its address fails the read."""
    headers = spark.read.parquet(os.path.join(folder, "headers"))
    payloads = spark.read.parquet(os.path.join(folder, "payloads"))
    intact = F.sha2("payload", 256) == F.col("address")
    payloads = payloads.withColumn(
        "payload", F.when(intact, F.col("payload"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("address"))).cast("binary")))
    refers_to = F.regexp_extract(F.coalesce(_field("WARC-Refers-To"), F.lit("")), r"(-?\d+)>$", 1)
    block = F.when(_field("WARC-Type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(payloads, "address").select(
        "page_id",
        _field("WARC-Type").alias("record_type"),
        F.when(refers_to != "", refers_to).cast("long").alias("refers_to"),
        "payload",
        F.concat("header", block, F.lit(f"{_LINE * 2}".encode())).alias("record"))
