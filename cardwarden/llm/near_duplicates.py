"""Similarity join of documents on their word shingles: which texts are at least 80 % alike.

Every text is the set of its five-word shingles.  Banded MinHash signatures propose
pairs: the labels of each band are hashed into one key, and texts that share a key
meet.  A band has as many labels as still let a pair at the threshold meet with the
wanted probability.  More bands allow longer ones, which keep texts that are only
half alike from chaining into large groups.  Each proposed group is then compared
exactly, in blocks of bounded size, so a large group of near copies is spread over
many tasks and no task or table ever lists its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm import text_batches as T
from cardwarden.operators.components import connected_components

SHINGLE = 5
THRESHOLD = 0.8
TREES = 40
RECALL = 0.9999
BLOCK_SHINGLES = 500_000
BLOCK_TEXTS = 1000  # two blocks meet as a matrix of texts by texts
_COLUMNS = 4096


def prefix_length(threshold: float, trees: int, recall: float, longest: int = 16) -> int:
    """Shorten the prefix until a pair of likeness ``threshold`` meets in some tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def _shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Each row's different shingles, sorted; a text of fewer words is one shingle, one without words has none."""
    *_, hashes, rows = T.words(column)
    shingles, out = T.window_hashes(hashes, size), []
    for a, b in zip(rows.tolist(), rows[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(shingles[a : b - size + 1]))
        else:
            out.append(T.window_hashes(hashes[a:b], b - a) if b > a else hashes[:0])
    return out


def _signatures(size: int, trees: int, prefix: int):
    """Task function: each text's set digest, number of shingles, and one key for each tree."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2**31, (trees, prefix), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = rng.integers(0, 2**32, (trees, prefix), dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.pieces(batches, "text"):
            sets = _shingle_sets(part["text"], size)
            counts = np.array([len(s) for s in sets])
            full = np.flatnonzero(counts)
            digests, keys = [None] * len(sets), np.zeros((len(full), trees), np.uint64)
            if len(full):
                flat = np.concatenate(sets)
                at = (np.cumsum(counts) - counts)[full]
                sums = np.stack([np.add.reduceat(flat, at), np.add.reduceat(T.mix(flat), at)], axis=1)
                for row, digest in zip(full, sums):
                    digests[row] = digest.tobytes()
                short = (flat >> np.uint64(32)).astype(np.uint32)
                for tree in range(trees):
                    for label in range(prefix):
                        lowest = np.minimum.reduceat((short ^ masks[tree, label]) * factors[tree, label], at)
                        keys[:, tree] = T.mix(keys[:, tree] + lowest + np.uint64(tree + 1))
            per_row = T.lists(keys.ravel().view(np.int64), np.where(counts > 0, trees, 0), pa.int64())
            yield pa.RecordBatch.from_arrays([part["id"], part["copy"], pa.array(digests, pa.binary()), pa.array(counts), per_row], ["id", "copy", "text_set", "n_shingles", "keys"])

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.pieces(batches, "text"):
            sets = _shingle_sets(part["text"], size)
            lists = T.lists(np.concatenate(sets).view(np.int64), np.array([len(s) for s in sets]), pa.int64())
            yield pa.RecordBatch.from_arrays([part["text_set"], part["candidates"], part["blocks"], lists], ["text_set", "candidates", "blocks", "shingles"])

    return run


def alike(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Matrix of which sets have a Jaccard likeness of at least ``threshold``; the diagonal is false."""
    sizes = np.array([len(s) for s in sets])
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = np.full((len(sets), len(sets)), (uses == len(sets)).sum(), np.float32)
    keep = (uses > 1) & (uses < len(sets))
    place = np.cumsum(keep) - 1
    used = keep[column]
    row, column = row[used], place[column[used]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = int(keep.sum())
    for start in range(0, shared, _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        held = np.zeros((len(sets), min(_COLUMNS, shared - start)), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        common += held @ held.T
    linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    np.fill_diagonal(linked, False)
    return linked


def _compare(threshold: float):
    """Group function: links of each text inside a block pair, and one link that joins it to its group there."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("candidates")
        names, groups = table["text_set"].to_pylist(), np.array(table["candidates"].to_pylist(), object)
        lists, sides, within = table["shingles"].combine_chunks(), table["side"].to_numpy(), table["within"].to_numpy()
        flat, cuts = lists.values.to_numpy(), lists.offsets.to_numpy()
        out: list[tuple[bytes, int, bytes]] = []
        starts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
        for a, b in zip(starts, [*starts[1:], len(names)]):
            side = sides[a:b]
            if b - a < 2 or not within[a] and side.min() == side.max():
                continue
            linked = alike([flat[cuts[i] : cuts[i + 1]] for i in range(a, b)], threshold)
            if not within[a]:  # two different blocks: links inside one of them are counted where it meets itself
                linked &= side[:, None] != side[None, :]
            label = np.arange(b - a)
            while True:
                lower = np.minimum(label, np.where(linked, label[None, :], b - a).min(axis=1))
                lower = lower[lower]
                if (lower == label).all():
                    break
                label = lower
            for i in np.flatnonzero(linked.any(axis=1)):
                out.append((names[a + i], int(linked[i].sum()), names[a + label[i]]))
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({"text_set": pa.array(columns[0], pa.binary()), "n_links": pa.array(columns[1], pa.int64()), "joined_to": pa.array(columns[2], pa.binary())})

    return run


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD,
    shingle: int = SHINGLE, trees: int = TREES, recall: float = RECALL,
) -> DataFrame:
    """One row for each row of ``docs``: its id, ``class_id``, ``n_links`` and ``n_copies``.

    Texts are linked when their shingle sets are alike to ``threshold``; a class
    holds all texts that links connect, and is named by its smallest id.
    ``n_links`` counts the other shingle sets linked to the row's own, ``n_copies``
    the rows with the same set.  A text without words is in a class of its own.
    Null ids never name a class that has another id.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.md5(text_column), F.lit("")).alias("copy"), F.col(text_column).alias("text"))
    shape = f"id {kind}, copy string, text_set binary, n_shingles bigint, keys array<bigint>"
    signed = T.written(rows.mapInArrow(_signatures(shingle, trees, prefix_length(threshold, trees, recall)), shape), "signatures")
    members = signed.select("id", "text_set")

    chosen = signed.where("text_set is not null").groupBy("text_set").agg(
        F.min(F.struct(F.col("id").isNull().alias("none"), "id", "copy", "n_shingles", "keys")).alias("r"), F.count(F.lit(1)).alias("n_copies"), F.min("id").alias("first_id")
    )
    chosen = T.written(chosen.select("text_set", "r.id", "r.copy", "r.n_shingles", "r.keys", "n_copies", "first_id"), "text-sets")
    keys = chosen.select("text_set", F.explode("keys").alias("key"))
    meeting = keys.groupBy("key").agg(F.min("text_set").alias("least"), F.max("text_set").alias("most")).where("least < most")
    groups = connected_components(keys.join(meeting, "key").select("text_set", "least")).toDF("text_set", "candidates")

    sized = chosen.select("text_set", "id", "copy", "n_shingles").join(groups, "text_set")
    sizes = sized.groupBy("candidates").agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_TEXTS)).cast("int").alias("blocks"))
    sized = T.written(sized.join(sizes, "candidates").select("text_set", F.col("id").alias("of_id"), F.col("copy").alias("of_copy"), "n_shingles", "candidates", "blocks"), "candidates")
    found = rows.join(sized, F.col("id").eqNullSafe(F.col("of_id")) & (F.col("copy") == F.col("of_copy"))).select("text_set", "candidates", "blocks", "text")
    sets = found.mapInArrow(_sets(shingle), "text_set binary, candidates binary, blocks int, shingles array<bigint>").dropDuplicates(["text_set"])

    # small groups share a task; a large one is cut into blocks, and each block meets itself and every other one
    tasks = max(1, round((sized.agg(F.sum("n_shingles")).first()[0] or 0) / BLOCK_SHINGLES))
    block = F.pmod(F.xxhash64("text_set"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = sets.select("*", block.alias("block"), other).select(
        "text_set", "candidates", "shingles", (F.col("block") > F.col("other")).cast("int").alias("side"), (F.col("block") == F.col("other")).alias("within"),
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("candidates"), F.lit(tasks))).otherwise(F.xxhash64("candidates", F.least("block", "other"), F.greatest("block", "other"))).alias("task"),
    )
    links = T.written(dealt.groupBy("task").applyInArrow(_compare(threshold), "text_set binary, n_links bigint, joined_to binary"), "links")

    counts = links.groupBy("text_set").agg(F.sum("n_links").alias("n_links"))
    classes = connected_components(links.select("text_set", "joined_to")).toDF("text_set", "class")
    named = chosen.select("text_set", "n_copies", "first_id").join(classes, "text_set", "left").withColumn("class", F.coalesce("class", "text_set"))
    names = named.groupBy("class").agg(F.min("first_id").alias("class_id"))
    known = named.join(names, "class").join(counts, "text_set", "left").select("text_set", "class_id", "n_links", "n_copies")
    return members.join(known, "text_set", "left").select(
        F.col("id").alias(id_column), F.when(F.col("text_set").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
    )


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its class of near duplicates, the different texts linked to it, and its copies."""
    return near_duplicate_classes(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
