"""Column expressions: exact rounding, day and month spans, text cleaning."""

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from mercado.functions import (
    day_span,
    fractional_hours,
    month_diff,
    month_name,
    rounded_quotient,
)


def _half_away(num: int, den: int, places: int) -> float:
    q = Fraction(num, den) * 10 ** places
    whole = int(abs(q) + Fraction(1, 2))
    return (whole if q >= 0 else -whole) / 10 ** places


def test_rounded_quotient_ties(spark):
    rows = [(201, 200), (1, 8), (-1, 8), (5, 1000), (-5, 1000), (2, 3), (0, 7), (1, 0)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(rounded_quotient("n", "d", 2)).collect()]
    assert got == [1.01, 0.13, -0.13, 0.01, -0.01, 0.67, 0.0, None]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1,
                max_size=40))
def test_rounded_quotient_matches_exact_rational(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(rounded_quotient("n", "d", 2, 100)).collect()]
    assert got == [_half_away(n * 100, d, 2) for n, d in pairs]


def test_day_span_truncates_toward_zero(spark):
    t = dt.datetime
    rows = [(t(2020, 1, 2, 1), t(2020, 1, 1, 23)), (t(2020, 1, 1, 1), t(2020, 1, 3)),
            (t(2020, 3, 10, 12), t(2020, 3, 7, 12)), (None, t(2020, 1, 1))]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(day_span("a", "b")).collect()] == [0, -1, 3, None]
    hours = [r[0] for r in df.select(fractional_hours("a", "b")).collect()]
    assert hours[0] == 2.0 and hours[2] == 72.0


def test_spans_ignore_daylight_saving(spark):
    # Across the 2018 daylight saving change in Sao Paulo, wall-clock
    # differences are still whole days.
    t = dt.datetime
    df = spark.createDataFrame([(t(2018, 11, 5, 0), t(2018, 11, 3, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(day_span("a", "b"), fractional_hours("a", "b")).first() == (2, 48.0)


def test_month_diff_and_name(spark):
    t = dt.datetime
    df = spark.createDataFrame([(t(2018, 2, 1), t(2018, 1, 31)), (t(2018, 10, 17), t(2016, 9, 4))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(month_diff("a", "b")).collect()] == [1, 25]
    assert [r[0] for r in df.select(month_name("b")).collect()] == ["January", "September"]
