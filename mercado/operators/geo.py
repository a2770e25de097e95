"""Zip-code lookups against the location records.

The location table has many rows per zip (often exact repeats), and a zip can
lie in two states.  Joining facts to it row by row repeats every fact once per
location row.  The operators here first count the lookup down to one row per
``(zip, state)`` with its row count as a weight, then join that: sums become
weighted sums and the join output has one row per fact and state instead of
one per fact and location record, with the same totals, means and distinct
counts as the row-by-row join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZIP = "geolocation_zip_code_prefix"
STATE = "geolocation_state"
EARTH_RADIUS_KM = 6371.0


def zip_state_weights(geo: DataFrame, zip_col: str = ZIP, state_col: str = STATE) -> DataFrame:
    """One row per (zip, state) of the location records with ``weight``, its
    number of records."""
    return (geo.groupBy(F.col(zip_col).alias("zip"), F.col(state_col).alias("state"))
            .agg(F.count("*").alias("weight")))


def geo_rollup(facts: DataFrame, weights: DataFrame, zip_col: str, value: str,
               id_col: str) -> DataFrame:
    """Per state reached through ``facts[zip_col]``: distinct ``id_col``
    values, the weighted total of ``value`` and the count of weighted non-NULL
    values, equal to the row-by-row join's ``COUNT(DISTINCT id)``,
    ``SUM(value)`` and ``COUNT(value)``.

    Returns ``state, ids, total, value_rows``.  Facts whose zip has no
    location record drop out, as in an inner join.
    """
    joined = facts.join(weights, facts[zip_col] == weights["zip"], "inner")
    w = F.col("weight")
    return joined.groupBy("state").agg(
        F.count_distinct(id_col).alias("ids"),
        F.sum(F.col(value) * w).alias("total"),
        F.sum(F.when(F.col(value).isNotNull(), w)).alias("value_rows"),
    )


def majority_state(geo: DataFrame, zip_col: str = ZIP, state_col: str = STATE) -> DataFrame:
    """One row per zip with the state held by most of its records; ties go to
    the smaller state code.  Returns ``zip, state``."""
    counts = zip_state_weights(geo, zip_col, state_col).where(F.col("state").isNotNull())
    best = F.min(F.struct((-F.col("weight")).alias("k"), F.col("state").alias("s")))
    return counts.groupBy("zip").agg(best.alias("b")).select("zip", F.col("b.s").alias("state"))


def zip_centres(geo: DataFrame, zip_col: str = ZIP) -> DataFrame:
    """Mean latitude and longitude of all records of each zip:
    ``zip, lat, lng``."""
    return geo.groupBy(F.col(zip_col).alias("zip")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"))


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.sin(dp / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
