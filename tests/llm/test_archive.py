"""The page archive: exact round trip and payloads stored once."""

import hashlib
import os

import pytest

from mercado.llm.archive import read_records, write_archive

SCHEMA = "page_id long, url string, html string, payload string"


def test_round_trip(spark, folder):
    long, short = "é" * 600, "short"
    pages = [(1, "http://a.example/\r\nX: y", long, "x"), (2, None, long, "x"), (5, "u", long, "x"), (3, "u", short, "x"),
             (4, "u", short, "x"), (6, "u", None, "x"), (7, "u", "", "x"), (8, "u", "z" * 1000, None)]
    write_archive(spark.createDataFrame(pages, SCHEMA), folder, date="2024-01-01T00:00:00Z")
    found = {r.page_id: r for r in read_records(spark, folder).collect()}
    assert len(found) == len(pages)
    for page_id, _, html, _ in pages:
        row, body = found[page_id], (html or "").encode()
        assert bytes(row.payload) == body
        refers_to = 5 if page_id in (1, 2) else None
        assert (row.record_type, row.refers_to) == ("revisit" if refers_to else "response", refers_to)
        header, _, rest = bytes(row.record).partition(b"\r\n\r\n")
        assert rest == (b"" if refers_to else body) + b"\r\n\r\n"
        assert f"WARC-Payload-Digest: sha1:{hashlib.sha1(body).hexdigest()}".encode() in header.split(b"\r\n")
        assert b"X: y" not in header.split(b"\r\n")
    assert spark.read.parquet(os.path.join(folder, "payloads")).count() == 4


def test_damaged_payload_fails_the_read(spark, folder, tmp_path):
    write_archive(spark.createDataFrame([(1, "u", "abc", "")], SCHEMA), folder, date="2024-01-01T00:00:00Z")
    other = str(tmp_path / "copy")
    spark.read.parquet(os.path.join(folder, "headers")).write.parquet(os.path.join(other, "headers"))
    (spark.read.parquet(os.path.join(folder, "payloads")).selectExpr("address", "cast('abd' as binary) payload")
     .write.parquet(os.path.join(other, "payloads")))
    with pytest.raises(Exception, match="damaged payload"):
        read_records(spark, other).collect()


def test_no_pages(spark, folder):
    write_archive(spark.createDataFrame([], SCHEMA), folder, date="2024-01-01T00:00:00Z")
    assert read_records(spark, folder).count() == 0
