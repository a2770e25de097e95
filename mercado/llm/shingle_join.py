"""Groups of near-duplicate documents by an exact join of their shingle sets.

Candidates share a prefix shingle under an order that puts rare words first, and
then under two more orders of all shingles, before their sets are compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercado.llm import set_join
from mercado.operators.components import connected_components

ORDERS = 3
_PARITY_WORDS = 8


def _whole(text: str) -> list[str]:
    return [text]


def near_duplicate_groups(documents: DataFrame, folder: str, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    A document's set are its distinct runs of ``width`` words, or all its words if
    it has fewer; words are split at ASCII white space with A-Z in lower case.
    Documents link when their sets' Jaccard similarity is at least ``percent`` %,
    and ``component_id`` is the smallest ``doc_id`` that links lead to.  NULL and
    wordless texts have no shingles and no links; a NULL id counts as the smallest.  Only ``doc_id`` and ``text``
    are read.  ``folder`` must be new and on shared storage; tables between the
    steps are written there."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(os.path.join(folder, name))
        return spark.read.parquet(os.path.join(folder, name))

    profiles = set_join.SetProfiles(texts, os.path.join(folder, "profiles"), _whole, width, percent, _PARITY_WORDS)

    def links(pairs: DataFrame, name: str) -> DataFrame:
        sets = written(set_join.whole_sets(profiles, pairs), f"sets_{name}")
        return set_join.matching(pairs, sets, percent, ORDERS).select(F.col("a").alias("u"), F.col("b").alias("v"))

    first = written(set_join.pairs_with_leader(profiles.met, percent), "first_pairs")
    groups = connected_components(links(first, "first"))
    state = profiles.state().join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    state = state.select("set_id", "parity", F.coalesce("component", "set_id").alias("component"))
    apart = F.col("x.component") < F.col("y.component")
    further = set_join.open_pairs(profiles.met, state, apart, percent, _PARITY_WORDS)
    further = written(further.join(first, ["a", "b"], "left_anti"), "further_pairs")
    if not further.isEmpty():
        edges = groups.select(F.col("node").alias("u"), F.col("component").alias("v"))
        groups = connected_components(edges.union(links(further, "further")))

    # Sets without shingles get no component, all others their own or their group's.
    rows = (profiles.sets.select("id", "size", "set_id")
            .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
            .select("id", "size", F.when(F.col("size") > 0, F.coalesce("component", "set_id")).alias("component")))
    least = rows.filter("component is not null").groupBy("component").agg(F.min("id").alias("least"))
    known = lambda column: F.when(column != set_join.NO_ID, column)
    return rows.join(least, "component", "left").select(
        known(F.col("id")).alias("doc_id"), F.col("size").cast("long").alias("n_shingles"),
        known(F.coalesce("least", "id")).alias("component_id"))
