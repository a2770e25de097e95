"""Cleaning the location records and the city and state text of buyers and
sellers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.functions import clean_city, strip_accents, upper_trim
from mercado.operators import great_circle_km
from mercado.operators.geo import ZIP
from mercado.operators.ranking import group_median


def _most_common(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per ``key`` the non-NULL ``value`` on most rows; ties go to the
    smaller value."""
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("k"), F.col(value).alias("v")))
    return counts.groupBy(key).agg(best.getField("v").alias(name))


def zip_location_dedupe(geo: DataFrame) -> DataFrame:
    """One row per zip prefix: most common cleaned city and state, mean
    point, record count and distinct states."""
    rows = geo.select(F.col(ZIP).alias("zip_code_prefix"),
                      clean_city("geolocation_city").alias("_city"),
                      F.col("geolocation_state").alias("_state"),
                      "geolocation_lat", "geolocation_lng")
    stats = rows.groupBy("zip_code_prefix").agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"),
        F.count("*").alias("row_count"), F.count_distinct("_state").alias("states"))
    return (stats.join(_most_common(rows, "zip_code_prefix", "_city", "city"), "zip_code_prefix", "left")
            .join(_most_common(rows, "zip_code_prefix", "_state", "state"), "zip_code_prefix", "left")
            .select("zip_code_prefix", "city", "state", "lat", "lng", "row_count", "states")
            .orderBy("zip_code_prefix"))


def city_name_variants(geo: DataFrame) -> DataFrame:
    """Groups of raw city spellings that share a letters-only, accent-free,
    lower-case key within a state, with at least two spellings."""
    keyed = geo.select(
        upper_trim("geolocation_state").alias("state"),
        F.regexp_replace(F.lower(strip_accents("geolocation_city")), r"[^\p{L}]", "")
        .alias("key_city"),
        F.col("geolocation_city").alias("spelling"), F.col(ZIP).alias("zip"))
    per_spelling = keyed.groupBy("state", "key_city", "spelling").agg(F.count("*").alias("_n"))
    top = F.min(F.struct((-F.col("_n")).alias("k"), F.col("spelling").alias("s")))
    groups = per_spelling.groupBy("state", "key_city").agg(
        F.array_sort(F.collect_list("spelling")).alias("spellings"),
        F.sum("_n").alias("rows"), top.getField("s").alias("top_spelling"))
    zips = keyed.groupBy("state", "key_city").agg(F.count_distinct("zip").alias("zips"))
    return (groups.where(F.size("spellings") >= 2).join(zips, ["state", "key_city"])
            .select("state", "key_city", "spellings", "rows", "zips", "top_spelling")
            .orderBy("state", "key_city"))


def zip_coordinate_outliers(geo: DataFrame, max_km: float = 100.0) -> DataFrame:
    """Distinct points lying more than ``max_km`` from their zip's centre,
    the centre being the separate medians of latitude and longitude over the
    zip's distinct points."""
    points = geo.groupBy(ZIP, "geolocation_lat", "geolocation_lng").agg(F.count("*").alias("rows"))
    centre = (group_median(points, [ZIP], "geolocation_lat", "center_lat")
              .join(group_median(points, [ZIP], "geolocation_lng", "center_lng"), ZIP))
    km = great_circle_km(F.col("geolocation_lat"), F.col("geolocation_lng"),
                         F.col("center_lat"), F.col("center_lng"))
    return (points.join(centre, ZIP).withColumn("distance_km", km)
            .where(F.col("distance_km") > max_km)
            .select(ZIP, "geolocation_lat", "geolocation_lng", "center_lat", "center_lng",
                    "distance_km", "rows")
            .orderBy(ZIP, "geolocation_lat", "geolocation_lng"))


def _zip_facts(geo: DataFrame) -> DataFrame:
    return geo.groupBy(F.col(ZIP).alias("_zip")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"),
        F.collect_set(upper_trim("geolocation_state")).alias("_states"))


def buyer_location_clean(buyers: DataFrame, geo: DataFrame) -> DataFrame:
    """One row per customer id with cleaned city and state and the zip's
    mean point; flags whether the zip is known and agrees on the state."""
    zips = _zip_facts(geo)
    joined = buyers.join(zips, buyers["customer_zip_code_prefix"] == zips["_zip"], "left")
    known = F.col("_zip").isNotNull()
    state = upper_trim("customer_state")
    return joined.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix",
        clean_city("customer_city").alias("city"), state.alias("state"),
        known.alias("zip_known"), "lat", "lng",
        F.when(known, F.array_contains("_states", state)).alias("zip_state_match"))


def merchant_city_clean(merchants: DataFrame, geo: DataFrame) -> DataFrame:
    """One row per seller: cleaned city (text after a '/' or ',' dropped), a
    junk flag, the zip's most common cleaned city, and the city to use."""
    zip_city = _most_common(geo.select(F.col(ZIP).alias("_zip"),
                                       clean_city("geolocation_city").alias("_c")),
                            "_zip", "_c", "zip_city")
    cleaned = F.trim(F.regexp_replace(clean_city("seller_city"), r"[/,].*$", ""))
    rows = merchants.select("seller_id", "seller_zip_code_prefix", cleaned.alias("city_clean"))
    junk = (F.col("city_clean") == "") | F.col("city_clean").rlike(r"[0-9@]")
    return (rows.join(zip_city, rows["seller_zip_code_prefix"] == zip_city["_zip"], "left")
            .select("seller_id", "city_clean", junk.alias("junk"), "zip_city",
                    F.when(junk, F.col("zip_city")).otherwise(F.col("city_clean")).alias("city_final"),
                    (F.col("city_clean") == F.col("zip_city")).alias("agrees"))
            .orderBy("seller_id"))
