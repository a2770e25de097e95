"""Output tables kept current by recomputing only what a batch touches.

Facts are stored by the part of the output they feed, such as a date.  A batch
adds its facts, then the parts it touches are recomputed from their facts and
replace the old ones; all other files stay.  Batch ids are recorded in the
output's commits, so running a batch again changes nothing, and a batch that
failed halfway is simply redone.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from mercado.sources.upsert import PartedLog, VersionedTable, parts_of


class RestatedTable:
    """An output table keyed by ``keys``, derived from a growing set of facts.

    ``keyed(rows)`` turns arriving rows into facts with the output's key columns
    (several per row if it counts in several places); ``compute(facts)`` aggregates
    facts into output rows.  A fact that repeats in ``dedupe`` and ``keys`` counts
    once.  ``part`` is an expression over ``keys``; ``sample`` has the columns of
    the arriving rows.  Where parts are many and small, ``fact_part`` can store
    facts in larger ones."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 keyed: Callable[[DataFrame], DataFrame], compute: Callable[[DataFrame], DataFrame],
                 dedupe: Sequence[str], part: Column, sample: DataFrame, fact_part: Column | None = None):
        self.keyed, self.compute, self.part = keyed, compute, part
        writers = None if fact_part is None else spark.sparkContext.defaultParallelism
        self.identity = list(dict.fromkeys([*dedupe, *keys]))
        # Schemas come from an empty batch, so ``compute`` may use steps that
        # only batch queries allow (checkpoints).
        empty = keyed(spark.createDataFrame([], sample.schema))
        self.facts = PartedLog(spark, os.path.join(path, "facts"), empty.schema, part if fact_part is None else fact_part)
        self.output = VersionedTable(spark, os.path.join(path, "output"), compute(empty).schema, part,
                                     writers)

    def apply(self, batch: DataFrame, batch_id, note: str | None = None) -> None:
        """Bring the output up to date with ``batch``; ``note`` is kept with it."""
        if str(batch_id) in self.output.applied_batches():
            return
        facts = self.keyed(batch).dropDuplicates(self.identity)
        touched = parts_of(facts, self.part)
        self.facts.add(facts, str(batch_id))
        everything = (self.facts.read(parts_of(facts, self.facts.part))
                      .where(self.part.cast("string").isin(touched)).dropDuplicates(self.identity))
        self.output.commit(self.compute(everything), str(batch_id), note)

    def read(self) -> DataFrame:
        return self.output.read()
