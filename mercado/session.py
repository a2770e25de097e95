"""Where jobs write.

Jobs that persist tables write below one output root: the session setting
``spark.mercado.outputDir`` when present, else ``<spark.checkpoint.dir>/mercado``.
On a cluster both must name a shared file system; nothing here falls back to a
machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

OUTPUT_SETTING = "spark.mercado.outputDir"


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_SETTING, None)
    if root:
        return root
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(f"set {OUTPUT_SETTING} or spark.checkpoint.dir to a shared folder")
    return os.path.join(ckpt, "mercado")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder for one run of ``job`` that no earlier run has used."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at ``spark.checkpoint.dir`` if the
    context has no checkpoint folder yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        spark.sparkContext.setCheckpointDir(folder)
