"""Period-over-period operators: previous value, percent change, running
totals and side-by-side period totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercado.functions.numeric import rounded_quotient


def _cols(names: Sequence[str | Column] | str | Column) -> list:
    if isinstance(names, (str, Column)):
        return [names]
    return list(names)


def period_change(df: DataFrame, value: str, order_by, partition_by=(),
                  base: str = "previous", prev_name: str = "prev",
                  change_name: str | None = "change", places: int = 2) -> DataFrame:
    """Add the previous row's ``value`` and the percent change on it.

    Rows are ordered by ``order_by`` (ascending, NULLs first) within
    ``partition_by``.  The change is ``(value - prev) / base * 100`` where
    ``base`` is ``'previous'`` (the usual base) or ``'current'``, rounded half
    away from zero; NULL on the first row or a zero divisor.  ``value`` must
    hold whole numbers.  Run it on aggregated rows: an empty ``partition_by``
    puts all rows in one window partition.
    """
    w = Window.partitionBy(*_cols(partition_by)).orderBy(*_cols(order_by))
    out = df.withColumn(prev_name, F.lag(value).over(w))
    if change_name is None:
        return out
    divisor = F.col(prev_name) if base == "previous" else F.col(value)
    if base not in ("previous", "current"):
        raise ValueError("base must be 'previous' or 'current'")
    change = F.when(F.col(prev_name).isNotNull(),
                    rounded_quotient(F.col(value) - F.col(prev_name), divisor, places, 100))
    return out.withColumn(change_name, change)


def running_total(df: DataFrame, value: str, order_by, partition_by=(),
                  name: str = "running_total") -> DataFrame:
    """Add the cumulative sum of ``value`` in ``order_by`` order.

    The frame is SQL's default RANGE frame, so rows that tie on the order
    keys share one total.
    """
    w = (Window.partitionBy(*_cols(partition_by)).orderBy(*_cols(order_by))
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.sum(value).over(w))


def compare_periods(df: DataFrame, value: str, period: Column | str, base, current,
                    base_name: str = "total_base", current_name: str = "total_current",
                    change_name: str = "increase", group_by=(), places: int = 2) -> DataFrame:
    """Totals of ``value`` in two periods side by side, in one aggregation pass,
    with the percent change from ``base`` to ``current``.

    A period without rows totals 0; with no rows at all (and no grouping) the
    totals are NULL.  The change is NULL when the base total is 0 or NULL.
    """
    p = F.col(period) if isinstance(period, str) else period
    v = F.col(value)
    zero = F.lit(0).cast(df.schema[value].dataType)
    aggs = [F.sum(F.when(p == F.lit(current), v).otherwise(zero)).alias(current_name),
            F.sum(F.when(p == F.lit(base), v).otherwise(zero)).alias(base_name)]
    grouped = df.groupBy(*_cols(group_by)).agg(*aggs) if group_by else df.agg(*aggs)
    change = rounded_quotient((F.col(current_name) - F.col(base_name)) * 100,
                              F.col(base_name) * 100, places, 100)
    return grouped.select(*_cols(group_by), F.col(current_name).cast("double").alias(current_name),
                          F.col(base_name).cast("double").alias(base_name),
                          change.alias(change_name))
