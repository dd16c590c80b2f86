"""Approximate nearest neighbours by inner product, with a small-world graph for each shard.

Vectors are dealt to shards of bounded size.  A shard's index is a hierarchy of
layers, each a graph over fewer vectors than the one below, kept as flat arrays
of neighbour numbers.  A search enters at the top, walks towards the query, and
goes down with the best places found; the shards' results are merged.  Many
queries walk at the same time, so each step is a few array operations.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden.llm import text_batches as T

SHARD = 16_384
LINKS, RANDOM_LINKS = 40, 4
LONG_LINKS = 8  # to those with the largest products, which long vectors have from further away
CANDIDATES = 64
THINNING = 16  # each layer has one vector of so many in the layer below
BREADTH = 200  # places that a search keeps on the lowest layer
ABREAST = 512  # queries that walk together
STEP = 4  # places that each of them looks around at a time


def _layer(vectors: np.ndarray, lengths: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Neighbour numbers of each vector: near ones in different directions first, then links back, largest products, and some at random.

    ``vectors`` have length 1; ``lengths`` are those that they had.
    """
    n = len(vectors)
    own, fixed = min(16, n - 1), LINKS - RANDOM_LINKS - LONG_LINKS
    links = np.full((n, LINKS), -1, np.int32)
    for a in range(0, n, 512):
        near = vectors[a : a + 512] @ vectors.T
        rows = np.arange(len(near))
        near[rows, a + rows] = -np.inf
        links[a : a + 512, fixed : fixed + LONG_LINKS] = np.argpartition(-near * lengths, LONG_LINKS - 1, axis=1)[:, :LONG_LINKS]
        k = min(CANDIDATES, n - 1)
        found = np.argpartition(-near, k - 1, axis=1)[:, :k]
        score = np.take_along_axis(near, found, 1)
        order = np.argsort(-score, axis=1)
        found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        between = np.matmul(vectors[found], vectors[found].transpose(0, 2, 1))
        kept = np.zeros(found.shape, bool)
        for j in range(k):  # closer to the vector than to any neighbour it already has
            kept[:, j] = ~(kept[:, :j] & (between[:, :j, j] > score[:, j : j + 1])).any(axis=1)
        first = np.argsort(~kept, axis=1, kind="stable")[:, :own]
        links[a : a + 512, :own] = np.take_along_axis(found, first, 1)
    target, source = links[:, :own].ravel(), np.repeat(np.arange(n, dtype=np.int32), own)
    order = np.argsort(target, kind="stable")
    target, source = target[order], source[order]
    rank = np.arange(len(target)) - np.searchsorted(target, target)
    fits = rank < fixed - own
    links[target[fits], own + rank[fits]] = source[fits]
    links[:, LINKS - RANDOM_LINKS :] = rng.integers(0, n, (n, RANDOM_LINKS))
    return links


def build_graph(vectors: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Members and neighbour arrays of every layer, lowest first; neighbours are numbered within their layer."""
    rng = np.random.default_rng(len(vectors))
    lengths = np.linalg.norm(vectors, axis=1)
    unit = vectors / lengths[:, None]
    members, links = [np.arange(len(vectors), dtype=np.int32)], []
    while len(members[-1]) > BREADTH:
        links.append(_layer(unit[members[-1]], lengths[members[-1]], rng))
        members.append(np.sort(rng.choice(members[-1], max(1, len(members[-1]) // THINNING), replace=False)))
    return members, links


def search_graph(vectors: np.ndarray, members: list[np.ndarray], links: list[np.ndarray], queries: np.ndarray, breadth: int = BREADTH) -> np.ndarray:
    """For each query the numbers of up to ``breadth`` near vectors; -1 fills up. The top layer is looked through in full."""
    places = np.broadcast_to(members[-1], (len(queries), len(members[-1])))
    for layer in range(len(links) - 1, -1, -1):
        held = vectors[members[layer]]
        wide = breadth if layer == 0 else breadth // 4
        start = np.searchsorted(members[layer], places)
        seen = np.zeros((len(queries), len(held) + 1), bool)
        seen[:, -1] = True
        found = np.full((len(queries), wide), -1)
        score = np.full((len(queries), wide), -np.inf, np.float32)
        open_ = np.zeros((len(queries), wide), bool)
        rows, around = np.arange(len(queries)), start
        while len(rows):
            around = np.where(np.take_along_axis(seen[rows], around, 1), -1, around)
            around = np.sort(around, axis=1)
            around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
            seen[rows[:, None], around] = True
            near = np.einsum("qkd,qd->qk", held[around], queries[rows])
            near[around < 0] = -np.inf
            all_found, all_score = np.hstack([found[rows], around]), np.hstack([score[rows], near])
            all_open = np.hstack([open_[rows], around >= 0])
            best = np.argpartition(-all_score, wide - 1, axis=1)[:, :wide]
            found[rows], score[rows] = np.take_along_axis(all_found, best, 1), np.take_along_axis(all_score, best, 1)
            open_[rows] = np.take_along_axis(all_open, best, 1)
            rows = rows[open_[rows].any(axis=1)]
            waiting = np.where(open_[rows], score[rows], -np.inf)
            nearest = np.argpartition(-waiting, STEP - 1, axis=1)[:, :STEP]
            usable = np.take_along_axis(open_[rows], nearest, 1)
            open_[rows[:, None], nearest] = False
            around = np.where(usable[:, :, None], links[layer][np.take_along_axis(found[rows], nearest, 1)], -1).reshape(len(rows), STEP * LINKS)
        places = np.where(found >= 0, members[layer][found], -1)
        if layer:
            places = np.where(places >= 0, places, places.max(axis=1, keepdims=True))
    return places


def _index(table: pa.Table) -> pa.Table:
    """One row for a shard: ids, vectors, and its graph as flat arrays."""
    table = table.combine_chunks().sort_by("vec_id")
    size = table["size"][0].as_py()
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
    members, links = build_graph(vectors)
    flat = {
        "vec_ids": table["vec_id"].to_numpy(), "vectors": vectors.ravel(), "layers": np.array([len(m) for m in members]),
        "members": np.concatenate(members), "links": np.concatenate([np.zeros(0, np.int32), *(x.ravel() for x in links)]),
    }
    kinds = {"vec_ids": pa.int64(), "vectors": pa.float32(), "layers": pa.int32(), "members": pa.int32(), "links": pa.int32()}
    return pa.table({"size": pa.array([size], pa.int32()), "shard": table["shard"][:1], **{c: T.lists(x, np.array([len(x)]), kinds[c]) for c, x in flat.items()}})


def _search(k: int):
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                get = lambda c: batch[c][row].values.to_numpy(zero_copy_only=False)
                size = batch["size"][row].as_py()
                ids, vectors, layers = get("vec_ids"), get("vectors").reshape(-1, size), get("layers")
                members = np.split(get("members"), np.cumsum(layers)[:-1])
                links = [x.reshape(-1, LINKS) for x in np.split(get("links"), np.cumsum(layers[:-1]) * LINKS)[:-1]]
                query_ids, queries = get("query_ids"), get("queries").reshape(-1, size)
                for a in range(0, len(queries), ABREAST):
                    near = search_graph(vectors, members, links, queries[a : a + ABREAST])
                    asked = np.repeat(query_ids[a : a + ABREAST], near.shape[1])
                    exact = np.einsum("qkd,qd->qk", vectors[near].astype(np.float64), queries[a : a + ABREAST].astype(np.float64)).ravel()
                    near, found = near.ravel(), ids[near.ravel()]
                    use = (near >= 0) & (found != asked)
                    asked, found, exact = asked[use], found[use], exact[use]
                    order = np.lexsort((found, -exact, asked))
                    asked, found, exact = asked[order], found[order], exact[order]
                    top = np.arange(len(asked)) - np.searchsorted(asked, asked) < k
                    yield pa.RecordBatch.from_arrays([pa.array(x[top]) for x in (asked, found, exact)], ["query_id", "vec_id", "score"])

    return run


def _block(table: pa.Table) -> pa.Table:
    table = table.combine_chunks().sort_by("vec_id")
    ids, vectors = table["vec_id"].to_numpy(), table["vector"].combine_chunks().flatten().to_numpy()
    return pa.table({
        "of_size": table["size"][:1], "block": table["shard"][:1],
        "query_ids": T.lists(ids, np.array([len(ids)]), pa.int64()), "queries": T.lists(vectors, np.array([len(vectors)]), pa.float32()),
    })


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding", shard: int = SHARD) -> DataFrame:
    """The ``k`` nearest other vectors found for each row that ``is_query`` selects: ``query_id, rank, vec_id, score``.

    Nearness is the inner product in double precision, ties go to the smaller id.
    Ids are whole numbers.  Rows with a null id, and vectors that are null, empty,
    zero or hold null or non-finite components, take no part; vectors are compared
    with those of their own length.  A repeated id is one candidate for each row.
    """
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector_column, lambda x: x != 0)
    rows = vectors.where(F.col(id_column).isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col(id_column).cast("bigint").alias("vec_id"), F.col(vector_column).cast("array<float>").alias("vector"), F.size(vector_column).alias("size"), is_query.alias("asked")
    )
    counts = rows.agg(F.count(F.lit(1)), F.count_if("asked")).first()
    parts = lambda n: max(1, ceil(n / shard))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(parts(n))).cast("int")
    index = T.written(
        rows.select("vec_id", "vector", "size", deal(counts[0]).alias("shard")).groupBy("size", "shard")
        .applyInArrow(_index, "size int, shard int, vec_ids array<bigint>, vectors array<float>, layers array<int>, members array<int>, links array<int>"),
        "vector-index",
    )
    blocks = rows.where("asked").select("vec_id", "vector", "size", deal(counts[1]).alias("shard")).groupBy("size", "shard").applyInArrow(
        _block, "of_size int, block int, query_ids array<bigint>, queries array<float>"
    )
    # every block of queries meets every shard once; a pair is one row of a few megabytes, dealt to a task of its own
    blocks = blocks.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts(counts[0]) - 1))).alias("of_shard"))
    pairs = index.join(blocks, (F.col("size") == F.col("of_size")) & (F.col("shard") == F.col("of_shard"))).repartition(F.col("shard"), F.col("block"))
    found = pairs.select("size", "vec_ids", "vectors", "layers", "members", "links", "query_ids", "queries").mapInArrow(_search(k), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
