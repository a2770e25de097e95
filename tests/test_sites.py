"""No exchange of a warehouse site for another zip saves one percent."""

import os

import numpy as np
import pytest

from mercado import jobs
from mercado.operators import zip_centres
from mercado.plans.sites import warehouse_sites
from mercado.sources import Tables


def _km(a, b):
    (x, y), (u, v) = np.radians(a).T[:, :, None], np.radians(b).T[:, None, :]
    h = np.sin((x - u) / 2) ** 2 + np.cos(x) * np.cos(u) * np.sin((y - v) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(h))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_sites_cannot_be_improved_by_one_exchange(spark, data_root, size):
    folder = os.path.join(data_root, size)
    found = jobs.warehouse_sites(spark, folder).toPandas()
    centres = zip_centres(Tables(spark, folder).zip_locations).toPandas().set_index("zip")
    orders, sites = found["orders"].to_numpy(), sorted(set(found["site_zip"]))
    assert len(sites) == 10 and found["zip_code_prefix"].is_unique
    every = _km(centres.loc[found["zip_code_prefix"]].to_numpy(), centres.to_numpy())
    own = [centres.index.get_loc(s) for s in sites]
    assert np.allclose(every[:, own].min(axis=1), found["km"], atol=1e-6)
    total = (orders * found["km"]).sum()
    for i in range(10):
        rest = every[:, own[:i] + own[i + 1:]].min(axis=1)
        assert (orders[:, None] * np.minimum(every, rest[:, None])).sum(axis=0).min() > 0.99 * total


def test_fewer_zips_than_sites(spark):
    """Made-up zips, one of them without orders and one without a centre."""
    locations = spark.createDataFrame([(z, float(z), 0.0) for z in range(4)],
                                      "geolocation_zip_code_prefix long, geolocation_lat double, geolocation_lng double")
    buyers = spark.createDataFrame([("a", 1), ("b", 2), ("c", 9), ("d", 2)], "customer_id string, customer_zip_code_prefix long")
    orders = spark.createDataFrame([("x", "a"), ("x", "a"), ("y", "b"), ("z", "c"), ("w", "d")], "order_id string, customer_id string")
    found = warehouse_sites(orders, buyers, locations, sites=3).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, 0.0), (2, 2, 2, 0.0)]
