"""Merkle trees over a table: one digest for each row, each source and the whole dataset, and a proof for each row.

Rows of a source, in id order, are the leaves of its tree; the roots of all sources
are in turn the leaves of one more tree.  Every level is a table of nodes, joined
with itself on the places of each node's siblings; the first node of each group then
gives the parent.  So a level costs a shuffle of short rows by place, however many
rows one source has, and going back from the root down, each node takes over the
path of its parent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden.llm import text_batches as T

ARITY = 3
STEP = "struct<left:string,right:string>"  # the siblings' digests on either side of a node


def digest(*values: Column) -> Column:
    """SHA-256 in hex of the values one after another: ``-`` for null, else the number of UTF-8 bytes, ``:`` and the value."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat(*parts), 256)


def placed(rows: DataFrame, tree: str, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in each ``tree`` (never null), and ``size``, the tree's number of rows.

    Rows are sorted over all tasks, so that no task needs a whole tree; each task's
    part of a tree then starts where the parts before it end.
    """
    key = [tree, *order]
    rows = rows.repartitionByRange(*[F.col(c) for c in key]).sortWithinPartitions(*key)
    rows = T.written(rows.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), name)
    parts = rows.groupBy(tree, "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("held"))
    whole = Window.partitionBy(tree)
    before = F.coalesce(F.sum("held").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(tree, "part", "first", before.alias("before"), F.sum("held").over(whole).alias("size"))
    return rows.join(parts, [tree, "part"]).withColumn("place", F.col("row") - F.col("first") + F.col("before")).drop("part", "row", "first", "before")


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes with the digests of their siblings, found by their places: ``left`` and ``right`` of the node."""
    slot = F.col("place") % arity
    out, sides = nodes, []
    for shift in range(1, arity):
        other = nodes.select("tree", F.col("place").alias(f"at{shift}"), F.col("digest").alias(f"digest{shift}"))
        out = out.withColumn(f"at{shift}", F.col("place") - slot + (slot + shift) % arity).join(other, ["tree", f"at{shift}"], "left")
        sides.append((shift, F.coalesce(f"digest{shift}", F.lit(""))))
    # Shifts count round the group: the last ones reach the siblings on the left.
    left = [F.when(slot + shift >= arity, found).otherwise("") for shift, found in sides]
    right = [F.when(slot + shift < arity, found).otherwise("") for shift, found in sides]
    return out.select("tree", "place", "size", "digest", F.concat(*left).alias("left"), F.concat(*right).alias("right"))


def paths_to_root(leaves: DataFrame, name: str, arity: int = ARITY) -> tuple[DataFrame, DataFrame]:
    """Build the trees above ``leaves`` (``tree, place, size, digest``).

    Returns their roots (``tree, digest``), and for each leaf ``tree, place, path``:
    the siblings on every level, lowest first.  A tree of one leaf has that leaf as
    its root and an empty path.
    """
    levels, nodes, roots = [], leaves.select("tree", "place", "size", "digest"), []
    height, size = 0, leaves.agg(F.max("size")).first()[0] or 0
    while arity**height < size:
        height += 1
    for level in range(height):
        roots.append(nodes.where("size = 1").select("tree", "digest"))
        held = T.written(_with_siblings(nodes.where("size > 1"), arity), f"{name}-{level}")
        levels.append(held)
        up = F.sha2(F.concat("digest", "right"), 256)
        nodes = held.where(F.col("place") % arity == 0).select(
            "tree", F.floor(F.col("place") / arity).alias("place"), F.ceil(F.col("size") / arity).alias("size"), up.alias("digest")
        )
    roots.append(nodes.select("tree", "digest"))
    every_root = roots[0]
    for more in roots[1:]:
        every_root = every_root.unionByName(more)

    nothing = F.array().cast(f"array<{STEP}>")
    paths = None
    for held in reversed(levels):
        own = F.array(F.struct("left", "right"))
        here = held.select("tree", "place", F.floor(F.col("place") / arity).alias("above"), own.alias("own"))
        if paths is None:
            paths = here.select("tree", "place", F.col("own").alias("path"))
        else:
            above = paths.select("tree", F.col("place").alias("above"), "path")
            paths = here.join(above, ["tree", "above"], "left").select("tree", "place", F.concat("own", F.coalesce("path", nothing)).alias("path"))
    single = leaves.where("size = 1").select("tree", "place", nothing.alias("path"))
    return every_root, single if paths is None else paths.unionByName(single)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest gives with the siblings of its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def dataset_manifest(
    docs: DataFrame, columns: Sequence[str], id_column: str = "doc_id", source_column: str = "source", arity: int = ARITY, received: Column | None = None,
) -> DataFrame:
    """One row for each row of ``docs``: its id, ``leaf``, ``subroot`` of its source, ``root`` and ``path`` from leaf to root.

    A leaf is the digest of ``columns``, in that order.  Leaves ascend by id and then by
    digest, nulls first, and sources by name, the null source first, so repeated rows
    and rows with equal ids have their places too.  ``received``, the digest of a row
    as it arrived elsewhere, is carried along for checking against the path.
    """
    source = F.col(source_column).cast("string")
    # "-" sorts before "=", so the null source comes first.
    tree = F.when(source.isNull(), "-").otherwise(F.concat(F.lit("="), source))
    leaf = digest(*[F.col(c) for c in columns])
    rows = docs.select(tree.alias("tree"), F.col(id_column).alias("id"), leaf.alias("digest"), (leaf if received is None else received).alias("received"))
    leaves = T.written(placed(T.written(rows, "leaves"), "tree", ["id", "digest"], "leaves-in-order"), "placed-leaves")
    subroots, paths = paths_to_root(leaves, "level", arity)

    tops = placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "tree", ["source"], "sources-in-order")
    tops = T.written(tops, "subroots")
    roots, top_paths = paths_to_root(tops, "top-level", arity)
    sources = tops.join(top_paths, ["tree", "place"]).join(roots.select("tree", F.col("digest").alias("root")), "tree")
    sources = sources.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("top_path"))
    return leaves.join(paths, ["tree", "place"]).join(sources, "tree").select(
        F.col("id").alias(id_column), F.col("digest").alias("leaf"), "subroot", "root", F.concat("path", "top_path").alias("path"), "received"
    )


def documents_manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its digests and proof, and whether a copy still leads to the root.

    Copies of every document whose id has an even checksum have lost their line
    breaks, as careless tools do; the others arrive unchanged.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = dataset_manifest(docs, columns, received=digest(*[F.col(c) for c in columns[:-1]], text))
    proof = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    out = found.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), folded(F.col("received"), F.col("path")).alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
