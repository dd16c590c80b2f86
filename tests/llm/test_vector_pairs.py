"""How blocks of queries meet the shards of the index, and vectors of uneven length."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwarden.llm import nearest_vectors


def test_shards_and_queries_are_dealt_by_shard_not_by_length_alone(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = spark.range(300).select(F.col("id").alias("vec_id"), F.array(F.cos("id"), F.sin("id")).alias("embedding"))
        found = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 10 == 0, k=5, shard=100)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(" in plan and not re.search(r"hashpartitioning\((of_)?size#\d+, \d+\)", plan)
        assert found.count() == 30 * 5
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("spread", [0, 0.4, 1])
def test_graph_finds_the_largest_products_whatever_the_lengths(spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 64))
    vectors *= np.exp(spread * rng.normal(size=(6000, 1))) / np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors = vectors.astype(np.float32)
    asked = np.arange(0, 6000, 60)
    found = nearest_vectors.search_graph(vectors, *nearest_vectors.build_graph(vectors), vectors[asked])
    products = vectors[asked] @ vectors.T
    nearest = np.argsort(-products, axis=1)[:, :20]
    assert np.mean([len(set(f) & set(n)) / 20 for f, n in zip(found.tolist(), nearest.tolist())]) >= 0.95
