"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercado.session import ensure_checkpoint_dir


def _stars(edges: DataFrame, wanted: Column) -> DataFrame:
    """Link the neighbours of each node that are ``wanted`` to the smallest
    node among it and its neighbours."""
    centre = edges.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    return (edges.join(centre, "u").filter(wanted & (F.col("v") != F.col("least")))
            .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it, for every
    node of ``edges`` (columns ``u`` and ``v`` of one ordered type; NULLs and loops
    are ignored).

    Stars around larger and smaller neighbours alternate until no edge changes,
    which takes a number of rounds that grows with the logarithm of the longest
    path.  Every round is checkpointed."""
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.select("u", "v").filter(F.col("u") != F.col("v"))
    edges = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    print_of = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    before, now = None, print_of(edges)
    while now != before:
        both = edges.union(edges.select("v", "u"))
        large = _stars(both, F.col("v") > F.col("u"))
        # After the large stars every edge leads from a node to a smaller one;
        # each node then hands its smaller neighbours, and itself, to the least.
        itself = large.select("u", F.col("u").alias("v")).distinct()
        edges = _stars(large.union(itself), F.lit(True)).checkpoint()
        before, now = now, print_of(edges)
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
