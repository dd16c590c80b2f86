"""Stages of the corpus pipeline on small invented documents."""

import corpus_pipeline


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(100))
    a, b = text("a"), text("b")
    rows = [(1, a), (1, a), (None, a), (2, a + " end"), (None, b), (None, b), (None, b + " end"), (5, text("c")), (5, text("d"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 4
    assert {(1, a), (5, text("c")), (5, text("d"))} <= set(kept)
    assert [t in (b, b + " end") for i, t in kept if i is None] == [True]
