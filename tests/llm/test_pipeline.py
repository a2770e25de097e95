"""The corpus pipeline on sample documents."""

import os

import corpus_pipeline
from mercado.llm.jobs import read


def test_stages_keep_columns_and_take_effect(spark, data_root, folder):
    source = os.path.join(data_root, "sf0.001")
    rows = read(spark, source, "documents")
    columns, counts = rows.columns, [rows.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, rows, source).write.parquet(os.path.join(folder, name))
        rows = spark.read.parquet(os.path.join(folder, name))
        counts.append(rows.count())
        if name != "packing":
            assert rows.columns == columns and counts[-1] <= counts[-2]
    assert counts[-2] > counts[0] / 2
    assert rows.select("doc_id").distinct().count() == counts[-2]


def test_one_document_of_a_group_stays_if_an_id_is_missing(spark):
    """Made-up copies, one of them without an id."""
    text = " ".join(f"word{i}" for i in range(40))
    rows = spark.createDataFrame([(None, text), (1, text), (2, text + " more"), (3, "something else"), (4, None)],
                                 "doc_id long, text string")
    stage = dict(corpus_pipeline.STAGES)["near_duplicates"]
    assert {r.doc_id for r in stage(spark, rows, "").collect()} == {None, 3, 4}
