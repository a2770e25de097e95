"""Choosing warehouse sites near the buyers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.operators import great_circle_km, zip_centres
from mercado.operators.geo import EARTH_RADIUS_KM

#: A site is exchanged if that makes the total shorter by this share.
LEAST_GAIN = 0.001


def _km(lat: np.ndarray, lng: np.ndarray, to_lat: float, to_lng: float) -> np.ndarray:
    half = np.sin((lat - to_lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((lng - to_lng) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(1, np.sqrt(half)))


def _best_change(centres: DataFrame, points: np.ndarray, sites: list, full: bool) -> tuple:
    """The change of the total, the new site and the number of the one it replaces, for the
    best of all ``centres`` as a new site.  Sites are only added until they are ``full``."""
    lat, lng, orders = points
    distances = np.array([_km(lat, lng, s.lat, s.lng) for s in sites] + [np.full(len(lat), 2e4)] * 2)
    nearest = distances.argmin(axis=0)
    first, second = np.partition(distances, 1, axis=0)[:2]
    shared = centres.sparkSession.sparkContext.broadcast((lat, lng, orders, nearest, first, second))
    count = len(sites)

    def changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lat, lng, orders, nearest, first, second = shared.value
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                km = _km(lat, lng, row["lat"], row["lng"])
                added = orders * np.minimum(km - first, 0)
                if full:
                    # Without its site, a point goes to the new one or to its second nearest.
                    moved = orders * (np.minimum(km, second) - first) - added
                    by_site = np.bincount(nearest, weights=moved, minlength=count)[:count]
                    out = int(by_site.argmin())
                    rows.append((float(added.sum() + by_site[out]), row["zip"], row["lat"], row["lng"], out))
                else:
                    rows.append((float(added.sum()), row["zip"], row["lat"], row["lng"], -1))
            names = ["change", "zip", "lat", "lng", "out"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in rows], pa.schema(
                list(zip(names, (pa.float64(), pa.int64(), pa.float64(), pa.float64(), pa.int32())))))

    free = centres.filter(~F.col("zip").isin([s.zip for s in sites])) if sites else centres
    return free.mapInArrow(changes, "change double, zip long, lat double, lng double, out int").orderBy("change", "zip").first()


def warehouse_sites(orders: DataFrame, buyers: DataFrame, locations: DataFrame, sites: int = 10) -> DataFrame:
    """Every zip with orders and its nearest of ``sites`` warehouses, placed so that all orders
    together travel a short way.

    Sites are added one by one where they save most, then exchanged while that makes the
    total shorter by a thousandth.  Each step weighs all zips as new sites, spread over
    the tasks.  What the tasks share has a row for each zip, so it doesn't grow with the
    orders."""
    centres = zip_centres(locations).filter("zip IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL")
    placed = (orders.select("order_id", "customer_id").distinct()
              .join(buyers.select("customer_id", F.col("customer_zip_code_prefix").alias("zip")), "customer_id")
              .groupBy("zip").agg(F.count_distinct("order_id").alias("orders")).join(centres, "zip").checkpoint())
    rows = placed.select("zip", "lat", "lng", "orders").orderBy("zip").toPandas()
    points = np.radians(rows["lat"].to_numpy()), np.radians(rows["lng"].to_numpy()), rows["orders"].to_numpy()
    radians = centres.select("zip", F.radians("lat").alias("lat"), F.radians("lng").alias("lng"))
    parts = centres.sparkSession.sparkContext.defaultParallelism
    radians = radians.repartition(parts, "zip").checkpoint()

    if len(rows) <= sites:
        chosen = rows["zip"].tolist()
    else:
        found = []
        while len(found) < sites:
            found.append(_best_change(radians, points, found, full=False))
        while True:
            total = (points[2] * np.min([_km(points[0], points[1], s.lat, s.lng) for s in found], axis=0)).sum()
            best = _best_change(radians, points, found, full=True)
            if best is None or best.change >= -LEAST_GAIN * total:
                break
            found[best.out] = best
        chosen = [s.zip for s in found]

    at = placed.sparkSession.createDataFrame([(z,) for z in chosen], "zip long").join(centres, "zip")
    places = at.agg(F.collect_list(F.struct("zip", "lat", "lng"))).scalar()
    options = F.transform(F.col("places"), lambda s: F.struct(
        great_circle_km(F.col("lat"), F.col("lng"), s["lat"], s["lng"]).alias("km"), s["zip"].alias("site_zip")))
    return (placed.withColumn("places", places).withColumn("site", F.array_min(options))
            .select(F.col("zip").alias("zip_code_prefix"), "orders", "site.site_zip", "site.km"))
