"""Making this package importable in Spark's Python workers."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

import mercado


def share_package(spark: SparkSession) -> None:
    """Add the folder that this package was imported from to the workers' path.

    Enough where executors see the same folder; elsewhere install the package on
    them or submit it with ``--py-files``."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(mercado.__file__)))
    environment = spark.sparkContext.environment
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, *paths]))
