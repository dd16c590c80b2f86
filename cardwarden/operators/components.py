"""Connected components of a graph given as a table of edges.

Alternates two steps until no edge changes.  The first links every node's larger
neighbours to the smallest node it knows, the second does so with its smaller
neighbours.  Long chains fold in a number of rounds that grows with the logarithm
of their length, and no round ever holds more edges than the input has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, label`` for every node of the two-column table ``edges``; the label is the smallest node of the component.

    Edges have no direction; rows with a NULL end are ignored, and a node linked
    only to itself is its own label.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.toDF("a", "b").where("a is not null and b is not null").distinct().checkpoint()
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = small.unionByName(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    labels = links.select(F.col("u").alias("node"), F.col("v").alias("label"))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))
