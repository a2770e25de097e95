"""Shares of a grand total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado.functions.numeric import rounded_quotient


def grand_total(df: DataFrame, value: Column | str) -> Column:
    """An aggregate over all of ``df`` as a scalar subquery: the sum of the
    column named ``value``, or ``value`` itself when it is an aggregate
    expression such as ``F.count("order_id")``.

    The subquery is one partial-then-final aggregate whose single value is
    shipped to every task, so rows never have to meet in one partition.
    """
    agg = F.sum(F.col(value)) if isinstance(value, str) else value
    return df.select(agg).scalar()


def total_of_groups(value: Column | str) -> Column:
    """The sum of ``value`` over all rows of a grouped result.  The few groups meet in
    one task, so that the table they come from is read only once."""
    return F.sum(value).over(Window.partitionBy())


def share_of_total(df: DataFrame, value: str, name: str = "share", places: int = 2) -> DataFrame:
    """Add each group's percent of the total of ``value``, rounded half away from
    zero.  ``df`` is a grouped result and ``value`` holds whole numbers."""
    return df.withColumn(name, rounded_quotient(F.col(value), total_of_groups(value), places, 100))
