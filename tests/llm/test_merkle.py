"""Digests, proofs and damage checks equal those of a plain model that holds the whole table."""

import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from cardwarden.llm.merkle import dataset_manifest, digest, documents_manifest, folded

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _leaf(*values):
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _tree(leaves, arity):
    """The root, and for each leaf its siblings left and right on every level."""
    nodes, at, paths = list(leaves), list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place - place % arity
            group = nodes[start:start + arity]
            paths[i].append(("".join(group[:place - start]), "".join(group[place - start + 1:])))
            at[i] = place // arity
        nodes = [_hash("".join(nodes[i:i + arity])) for i in range(0, len(nodes), arity)]
    return nodes[0], paths


def _model(rows, arity=3):
    """``(id, leaf) -> subroot, root, path``; rows are tuples in the order of COLUMNS."""
    sources = {}
    for row in rows:
        sources.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _leaf(*row)))
    trees = []
    for source in sorted(sources, key=lambda s: (s is not None, (s or "").encode())):
        leaves = sorted(sources[source])
        trees.append((leaves, *_tree([leaf for *_, leaf in leaves], arity)))
    root, tops = _tree([subroot for _, subroot, _ in trees], arity)
    return sorted(
        (present, i, leaf, subroot, root, path + top)
        for (leaves, subroot, paths), top in zip(trees, tops) for (present, i, leaf), path in zip(leaves, paths)
    )


def _rows(found):
    return sorted((r.doc_id is not None, r.doc_id or 0, r.leaf, r.subroot, r.root, [tuple(step) for step in r.path]) for r in found.collect())


def test_odd_rows_and_every_arity(spark):
    rows = [(i, f"s{i % 3}" if i % 7 else None, "en", i, f"text {i}") for i in range(40)]
    rows += [(None, "s1", None, None, None), (None, "s1", None, None, None), (5, "s5", "é", 1, ""), (5, "s5", "é", 1, ""), (5, "", "x", None, "😀"), (1, "-", "x", 1, "-")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").withColumn("tree", F.lit("x"))
    for arity in (2, 3, 5):
        assert _rows(dataset_manifest(docs, COLUMNS, arity=arity)) == _model(rows, arity)
    assert dataset_manifest(docs.limit(0), COLUMNS).collect() == []
    only = dataset_manifest(docs.where("source = ''"), COLUMNS).first()
    assert only.path == [] and only.leaf == only.subroot == only.root


def test_every_change_of_a_row_is_found(spark):
    rows = [(i, "a", "en", 3, f"t{i}") for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    received = digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.when(F.col("doc_id") == 4, "changed").otherwise(F.col("text")))
    checked = dataset_manifest(docs, COLUMNS, received=received).select("doc_id", (folded(F.col("received"), F.col("path")) == F.col("root")).alias("holds"))
    assert {r.doc_id for r in checked.collect() if not r.holds} == {4}


def test_sample_documents(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select(*COLUMNS).collect()]
    texts = {row[0]: row for row in docs}
    found = {r.doc_id: r for r in documents_manifest(spark, sf0001).collect()}
    for _, i, leaf, subroot, root, path in _model(docs):
        *rest, text = texts[i]
        damaged = zlib.crc32(str(i).encode()) % 2 == 0
        node = _leaf(*rest, text.replace("\n", "") if damaged else text)
        for left, right in path:
            node = _hash(left + node + right)
        proof = _hash("".join(left + right for left, right in path))
        assert tuple(found[i]) == (i, leaf, subroot, root, proof, node, node == root)
    assert len(found) == len(docs) and 0 < sum(r.verified for r in found.values()) < len(docs)
