"""Document fingerprints that tell two versions apart: invertible Bloom lookup sketches.

A text is the multiset of its passages (lines, cut at sentence ends
and after some words).  Each
passage digest is added to three cells of a small table; a cell keeps the number
of its digests, their exclusive or, and a check value.  Subtracting the tables of
two versions cancels what they share.  Cells left with one digest give it away
("peeling"), until the digests only one version has are recovered.  Where that
fails, the table was too small for the difference, and a larger one is tried.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden.llm import text_batches as T

CELLS = 18  # in a stored fingerprint; a multiple of three
_SEEDS = np.array([0x1B873593CC9E2D51, 0x2545F4914F6CDD1D, 0x5851F42D4C957F2D], np.uint64)
_STORED = np.dtype([("count", "<i2"), ("key", "<u8"), ("check", "<u2")])


def passage_digests(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The digest of every passage, and the number of its text; repeats of a passage get digests of their own."""
    data, bounds = T.text_bytes(pa.array(texts, pa.string()))
    after_end = np.zeros(len(data), bool)
    after_end[1:] = np.isin(data[:-1], np.frombuffer(b".!?", np.uint8))
    after_end[2:] |= (data[:-2] + data[1:-1]) % 16 == 0  # text without sentence ends is cut after words with certain last letters
    inside = (data != 10) & (data != 13) & ~((data == 32) & after_end)
    starts, ends, rows = T.segments(inside, bounds)
    digests, row = T.run_hashes(data, inside, starts, ends), np.repeat(np.arange(len(texts)), np.diff(rows))
    order = np.lexsort((digests, row))
    digests, row = digests[order], row[order]
    new = np.ones(len(digests), bool)
    new[1:] = (digests[1:] != digests[:-1]) | (row[1:] != row[:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return T.mix(digests + (np.arange(len(new)) - first).astype(np.uint64) * _SEEDS[0]), row


class Sketches:
    """The tables of many texts side by side, ``cells`` for each."""

    def __init__(self, rows: int, cells: int):
        self.cells = cells
        self.count = np.zeros(rows * cells, np.int64)
        self.key, self.check = np.zeros((2, rows * cells), np.uint64)

    def add(self, digests: np.ndarray, row: np.ndarray, sign: np.ndarray | int) -> None:
        part = self.cells // 3
        for i, seed in enumerate(_SEEDS):
            at = row * self.cells + i * part + (T.mix(digests ^ seed) % np.uint64(part)).astype(np.int64)
            np.add.at(self.count, at, sign)
            np.bitwise_xor.at(self.key, at, digests)
            np.bitwise_xor.at(self.check, at, T.mix(digests))

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Recovered digests, their texts and signs, and which texts were recovered in full."""
        found = []
        while True:
            at = np.flatnonzero((np.abs(self.count) == 1) & (T.mix(self.key) == self.check))
            row, digests, sign = at // self.cells, self.key[at], self.count[at]
            once = np.unique(T.mix(digests + row.astype(np.uint64)), return_index=True)[1]
            if not len(once):
                break
            found.append((digests[once], row[once], sign[once]))
            self.add(digests[once], row[once], -sign[once])
        left = (self.count != 0) | (self.key != 0)
        done = ~left.reshape(-1, self.cells).any(axis=1)
        digests, row, sign = (np.concatenate(x) for x in zip(*found)) if found else (self.key[:0], self.count[:0], self.count[:0])
        return digests, row, sign, done

    def stored(self) -> list[str]:
        cells = np.empty(len(self.count), _STORED)
        cells["count"], cells["key"], cells["check"] = self.count, self.key, self.check & np.uint64(0xFFFF)
        size = self.cells * _STORED.itemsize
        raw = cells.tobytes()
        return [base64.b64encode(raw[i : i + size]).decode() for i in range(0, len(raw), size)]


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], rows: int, cells: int = CELLS) -> np.ndarray:
    """Share of all passages that both versions have, for ``rows`` pairs of texts; two empty texts are alike."""
    size_a, size_b = (np.bincount(x[1], minlength=rows) for x in (a, b))
    only_a, open_rows = np.zeros(rows, np.int64), np.arange(rows)
    while len(open_rows):
        place = np.full(rows, -1)
        place[open_rows] = np.arange(len(open_rows))
        sketch = Sketches(len(open_rows), cells)
        for (digests, row), sign in ((a, 1), (b, -1)):
            held = place[row] >= 0
            sketch.add(digests[held], place[row[held]], sign)
        _, row, sign, done = sketch.peel()
        only_a[open_rows] = np.where(done, np.bincount(row[sign > 0], minlength=len(open_rows)), 0)
        open_rows, cells = open_rows[~done], cells * 4
    common = size_a - only_a
    union = size_a + size_b - common
    return np.where(union > 0, common / np.maximum(union, 1), 1.0)


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_RESULT = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _compared(texts: list[str], following: list[str]) -> list[pa.Array]:
    n, edited = len(texts), [edited_text(a, b) for a, b in zip(texts, following)]
    own, new, other = (passage_digests(x) for x in (texts, edited, following))
    stored = []
    for digests, row in (own, new):
        sketch = Sketches(n, CELLS)
        sketch.add(digests, row, 1)
        stored.append(pa.array(sketch.stored(), pa.string()))
    shas = [hashlib.sha256(x.encode()).hexdigest() for x in edited]
    return [pa.array([len(x) for x in texts], pa.int64()), pa.array(shas, pa.string()), *stored, pa.array(likeness(own, new, n)), pa.array(likeness(own, other, n))]


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the next; the task's first and last keep their texts for the tasks beside it."""
    names = ["doc_id", *_RESULT, "task", "last", "text"]
    task, waiting = TaskContext.get().partitionId(), None

    def edge(doc: pa.Array, text: str, last: bool) -> pa.RecordBatch:
        empty = [pa.nulls(1, k) for k in (pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64())]
        return pa.RecordBatch.from_arrays([doc, *empty, pa.array([task], pa.int32()), pa.array([last]), pa.array([text], pa.string())], names)

    for part in T.pieces(batches, "text", 1 << 20):
        ids, texts = part["doc_id"], [x or "" for x in part["text"].to_pylist()]
        if waiting is None:
            yield edge(ids[:1], texts[0], False)
        else:
            ids, texts = pa.concat_arrays([waiting[0], ids]), [waiting[1], *texts]
        n = len(texts) - 1
        waiting = ids[n:], texts[n]
        if n:
            yield pa.RecordBatch.from_arrays([ids[:n], *_compared(texts[:n], texts[1:]), pa.array([task] * n, pa.int32()), pa.nulls(n, pa.bool_()), pa.nulls(n, pa.string())], names)
    if waiting:
        yield edge(*waiting, True)


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in T.pieces(batches, "text", 1 << 20):
        yield pa.RecordBatch.from_arrays([part["doc_id"], *_compared(part["text"].to_pylist(), part["following"].to_pylist())], ["doc_id", *_RESULT])


def fingerprint_neighbours(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, which ends like the next document begins.

    The next document is the one with the next smaller id, and for the smallest
    id the largest; equal ids are ordered by their texts, null ids come last.  A
    null text counts as empty.  Returns ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    result = f"doc_id {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    order = [F.col("doc_id").desc(), F.xxhash64("text")]
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    compared = T.written(rows.mapInArrow(_walk, result + ", task int, last boolean, text string"), "fingerprints")

    # two rows a task: its last document is followed by the first one of the next task that has any
    tasks = Window.orderBy("task", "last")
    edges = compared.where("last is not null").select("doc_id", "last", "text", F.lead("text").over(tasks).alias("following"), F.first("text").over(tasks).alias("first"))
    closing = edges.where("last").select("doc_id", "text", F.coalesce("following", "first").alias("following"))
    return compared.where("last is null").select("doc_id", *_RESULT).unionByName(closing.mapInArrow(_finish, result))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and their edited versions, with the likeness of each pair."""
    return fingerprint_neighbours(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
