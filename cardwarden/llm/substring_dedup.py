"""Remove passages that another document already has, word window by word window.

A window is ``window`` consecutive words of one document.  A word goes when it
lies in a window whose word sequence also starts in a document with a smaller
id; every window is judged on the input texts.

Comparing all windows of a corpus would shuffle one row for each word, so the
search doubles its length: every window is first represented by one short
sequence inside it (the one with the smallest hash, which equal windows share).
Only windows whose sequence occurs in two different texts are tried again with
sequences of twice the length, until the sequence is the window itself.

Exact copies need no windows: the first copy stands for all of them in the
search, and later copies lose everything a window covers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm import text_batches as T

WINDOW = 50
SHORTEST = 25
HOT_SHARE = 1 / 5000  # keys with more of all rows than this are joined by broadcast; there are fewer than 5000 such keys


def sequence_lengths(window: int, shortest: int) -> list[int]:
    """``window`` and its halves down to ``shortest``, in ascending order."""
    lengths = [window]
    while (half := (lengths[0] + 1) // 2) >= max(1, shortest):
        if half == lengths[0]:
            break
        lengths.insert(0, half)
    return lengths


def _window_keys(hashes: np.ndarray, rows: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window inside one row: its first word, and the smallest hash of its sequences of ``length``."""
    keys, size = T.window_hashes(hashes, length), 1
    while size < window - length + 1:
        step = min(size, window - length + 1 - size)
        keys = np.minimum(keys[:-step], keys[step:]) if len(keys) > step else keys[:0]
        size += step
    at = np.flatnonzero(np.arange(len(keys)) + window <= np.repeat(rows[1:], np.diff(rows))[: len(keys)])
    return at, keys[at].view(np.int64)


def _keys_by_row(at: np.ndarray, keys: np.ndarray, rows: np.ndarray) -> pa.Array:
    """List column of each row's keys, neighbouring repeats dropped."""
    row = np.searchsorted(rows, at, "right") - 1
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
    return T.lists(keys[new], np.bincount(row[new], minlength=len(rows) - 1), pa.int64())


def _repeated_keys(length: int, window: int):
    """Task function: the keys of each text's windows, or of those windows whose earlier key was repeated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.pieces(batches, "text"):
            *_, hashes, rows = T.words(part["text"])
            at, keys = _window_keys(hashes, rows, length, window)
            if "keys" in part.schema.names:
                _, shorter = _window_keys(hashes, rows, (length + 1) // 2, window)
                held = _member(at, shorter, rows, part["keys"])
                at, keys = at[held], keys[held]
            yield pa.RecordBatch.from_arrays([part["id"], part["copy"], _keys_by_row(at, keys, rows)], ["id", "copy", "keys"])

    return run


def _member(at: np.ndarray, keys: np.ndarray, rows: np.ndarray, wanted: pa.Array) -> np.ndarray:
    """Which windows have a key listed for their own row."""
    held = np.zeros(len(at), bool)
    cuts = np.searchsorted(at, rows)
    for i in np.flatnonzero(wanted.is_valid().to_numpy(zero_copy_only=False)):
        a, b = cuts[i], cuts[i + 1]
        if b > a:
            held[a:b] = np.isin(keys[a:b], wanted[i].values.to_numpy(zero_copy_only=False))
    return held


def _cut(window: int, names: list[str]):
    """Task function: the texts without the words that listed windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.pieces(batches, "__text"):
            data, starts, ends, hashes, rows = T.words(part["__text"])
            at, keys = _window_keys(hashes, rows, window, window)
            row = np.searchsorted(rows, at, "right") - 1
            later = part["__later"].fill_null(False).to_numpy(zero_copy_only=False)
            at = at[_member(at, keys, rows, part["__keys"]) | later[row]]
            edge = np.bincount(at, minlength=len(starts) + 1) - np.bincount(at + window, minlength=len(starts) + 1)
            gone = np.cumsum(edge)[: len(starts)] > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[rows])
            texts = part["__text"].to_pylist()
            for i in np.flatnonzero(removed):
                a, b = rows[i], rows[i + 1]
                first, last, _ = T.segments(~gone[a:b], np.array([0, b - a]))
                texts[i] = " ".join(data[starts[a + x] : ends[a + y - 1]].tobytes().decode() for x, y in zip(first, last))
            new = {"kept_text": pa.array(texts, pa.string()), "n_words": pa.array(np.diff(rows)), "n_removed": pa.array(removed)}
            yield pa.RecordBatch.from_arrays([new[n] if n in new else part[n] for n in names], names)

    return run


def _with_first(single: DataFrame) -> DataFrame:
    """The rows of ``single`` whose key occurs more than once, with the smallest id that has the key.

    A passage or text that many documents share would put all its rows into one task of
    a join by key, so the few hottest keys go to the rows instead.
    """
    counted = T.written(single.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated-keys")
    limit = (counted.agg(F.sum("n")).first()[0] or 0) * HOT_SHARE
    hot = F.broadcast(counted.where(F.col("n") > limit).select("key", "first"))
    rest = counted.where(F.col("n") <= limit).select("key", "first")
    return single.join(hot, "key").unionByName(single.join(hot, "key", "left_anti").join(rest, "key"))


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW, shortest: int = SHORTEST
) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_words`` and ``n_removed`` (columns of these names are replaced).

    ``kept_text`` is the text itself where nothing was removed; elsewhere the
    remaining stretches, joined by a space.  A null text has no words and stays
    null.  A null id counts as larger than any other, so its text never makes
    another document lose words.  Rows with the same id never cut each other,
    and an empty table gives an empty result.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.md5(text_column), F.lit("")).alias("copy"), F.col(text_column).alias("text")
    )
    shape = f"id {kind}, copy string, keys array<bigint>"
    lengths = sequence_lengths(window, shortest)
    # keys are kept for each id and text, so that many rows without an id never form one group
    part = F.xxhash64("copy").alias("part")

    found = T.written(rows.mapInArrow(_repeated_keys(lengths[0], window), shape), "passages")
    # later copies of a text lose every window; only the first copy goes on
    copies = _with_first(found.select("id", F.col("copy").alias("key"))).where("first < id or (id is null and first is not null)")
    later = T.written(copies.select("id", F.col("key").alias("copy")).distinct(), "later-copies")
    known = found.join(later, found.id.eqNullSafe(later.id) & (found.copy == later.copy), "left_anti").select(found.id, F.xxhash64(found.copy).alias("part"), "keys")
    for i, length in enumerate(lengths):
        if i:
            known = known.toDF("of", "of_part", "keys")
            tried = rows.join(known, F.col("id").eqNullSafe(F.col("of")) & (part == F.col("of_part"))).select("id", "copy", "text", "keys")
            known = T.written(tried.mapInArrow(_repeated_keys(length, window), shape), "passages").select("id", part, "keys")
        single = known.select("id", "part", F.explode("keys").alias("key"))
        single = _with_first(single)
        if length == window:
            single = single.where("first < id or (id is null and first is not null)")
        known = single.groupBy("id", "part").agg(F.collect_set("key").alias("keys"))

    every = F.lit(None).cast("array<bigint>")
    cuts = known.select("id", "part", F.lit(None).cast("string").alias("copy"), "keys", F.lit(False).alias("later")).unionByName(later.select("id", part, "copy", every.alias("keys"), F.lit(True).alias("later")))
    cuts = cuts.groupBy("id", "part").agg(F.first("keys", True).alias("keys"), F.collect_set("copy").alias("copies"))
    own = docs.drop("kept_text", "n_words", "n_removed")
    same = F.col(id_column).eqNullSafe(F.col("__id")) & (F.xxhash64(F.coalesce(F.md5(text_column), F.lit(""))) == F.col("__part"))
    joined = own.join(cuts.toDF("__id", "__part", "__keys", "__copies"), same, "left").select(
        *own.columns, F.col(text_column).alias("__text"), "__keys", F.array_contains("__copies", F.md5(text_column)).alias("__later")
    )
    out = own.withColumns({"kept_text": F.lit("").cast("string"), "n_words": F.lit(0).cast("bigint"), "n_removed": F.lit(0).cast("bigint")}).schema
    for field in out:
        field.nullable = True
    return joined.mapInArrow(_cut(window, out.names), out)


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier document's passage, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    rest = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[ \t\n\x0B\f\r]+", " "))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(rest, 256).alias("kept_sha256"))
