"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from mercado.sources import SCHEMAS


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per table of ``folder``."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float) and value == 0:
        return 0.0
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(df) -> list[tuple]:
    return [tuple(normalise(v) for v in r) for r in df.collect()]


def same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def same_rows(got: list[tuple], expected: list[tuple], ordered: bool) -> bool:
    if not ordered:
        got, expected = sorted(got, key=repr), sorted(expected, key=repr)
    return len(got) == len(expected) and all(
        len(g) == len(e) and all(same_value(x, y) for x, y in zip(g, e))
        for g, e in zip(got, expected))


def first_difference(got, expected, ordered):
    if not ordered:
        got, expected = sorted(got, key=repr), sorted(expected, key=repr)
    for g, e in zip(got, expected):
        if not (len(g) == len(e) and all(same_value(x, y) for x, y in zip(g, e))):
            return g, e
    return len(got), len(expected)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
