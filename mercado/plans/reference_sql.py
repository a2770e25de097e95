"""DuckDB statements that state what the analyses return.

Each ``sql/<analysis>.sql`` file is a self-contained query over views named
after the order tables.  They are written independently of the Spark plans
(for example they join every location record row by row instead of using the
weighted lookup) so that comparing the two checks the Spark rewrites.
"""

from __future__ import annotations

from importlib import resources


def _folder():
    return resources.files("mercado.plans").joinpath("sql")


def analysis_sql(name: str) -> str:
    """The DuckDB statement for one analysis."""
    return _folder().joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Every DuckDB statement, keyed by analysis name."""
    out = {}
    for entry in sorted(_folder().iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
