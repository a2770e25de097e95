"""Every analysis that has a DuckDB statement returns the same rows as it,
on a sample folder and on the folder of odd rows (NULLs, repeats, repeated
keys)."""

import os

import pytest

from mercado import jobs
from mercado.plans.reference_sql import all_sql

from helpers import duckdb_over, first_difference, normalise, rows_of, same_rows

STATEMENTS = all_sql()


def _folders(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def _ordered(sql: str) -> bool:
    tail = sql.upper().rsplit(")", 1)[-1]
    return "ORDER BY" in tail


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, data_root, name):
    sql = STATEMENTS[name]
    for folder in _folders(data_root):
        expected = [tuple(normalise(v) for v in r)
                    for r in duckdb_over(folder).execute(sql).fetchall()]
        got = rows_of(getattr(jobs, name)(spark, folder))
        ordered = _ordered(sql)
        assert same_rows(got, expected, ordered), (folder, first_difference(got, expected, ordered))
