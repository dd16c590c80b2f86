"""Document quality from raw bytes: a small convolutional network in numpy.

The whole text is cut into overlapping chunks of ``CHUNK`` bytes.  Learned
filters slide over the bits of neighbouring bytes; a chunk is described by how
strongly each filter answers and by how much the chunk repeats itself.  A hidden
layer looks at each chunk, the strongest answers of all chunks are kept, and one
probability comes out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm import text_batches as T
from cardwarden.llm.labelled import fold, labelled_texts

CHUNK, OVERLAP = 512, 64
WIDTH, STEP = 8, 4  # bytes that a filter sees, and bytes from one place to the next
FILTERS, HIDDEN = 16, 16
LAGS = range(1, 33)
PER_CLASS = 1000
SAMPLED_CHUNKS = 64  # of a labelled text, for fitting only
TRAINING_CHUNKS = 8  # of these, in one training step


@dataclass
class Network:
    filters: np.ndarray  # bits of WIDTH bytes and a constant, by filter
    hidden: np.ndarray  # chunk description and a constant, by hidden unit
    output: np.ndarray  # hidden units and a constant

    def answers(self, bits: np.ndarray) -> np.ndarray:
        return np.maximum(bits @ self.filters[:-1] + self.filters[-1], 0)

    def scores(self, chunks: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Probability for each text; ``rows`` says where the chunks of each begin."""
        parts = []
        for i in range(0, len(chunks), 256):
            part = chunks[i : i + 256]
            parts.append(np.hstack([self.answers(_bits(part)).mean(axis=1), _echo(part)]))
        units = np.maximum(np.vstack(parts) @ self.hidden[:-1] + self.hidden[-1], 0)
        return 1 / (1 + np.exp(-(np.maximum.reduceat(units, rows) @ self.output[:-1] + self.output[-1])))


def chunks_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All chunks of all texts as rows of bytes, filled up with spaces, and where each text's chunks begin."""
    data, bounds = T.text_bytes(column)
    sizes = np.diff(bounds)
    counts = 1 + np.maximum(0, -(-(sizes - CHUNK) // (CHUNK - OVERLAP)))
    rows = np.cumsum(counts) - counts
    start = (np.arange(counts.sum()) - np.repeat(rows, counts)) * (CHUNK - OVERLAP) + np.repeat(bounds[:-1], counts)
    at = start[:, None] + np.arange(CHUNK)
    inside = at < np.repeat(bounds[1:], counts)[:, None]
    return np.where(inside, np.append(data, np.uint8(32))[np.minimum(at, len(data))], np.uint8(32)), rows


def _bits(chunks: np.ndarray) -> np.ndarray:
    places = np.lib.stride_tricks.sliding_window_view(chunks, WIDTH, axis=1)[:, ::STEP]
    return np.unpackbits(places, axis=2).astype(np.float32)


def _echo(chunks: np.ndarray) -> np.ndarray:
    """How often a byte equals the one some places earlier, for the best distance and on average."""
    same = np.stack([(chunks[:, lag:] == chunks[:, :-lag]).mean(axis=1) for lag in LAGS], axis=1)
    return np.stack([same.max(axis=1), same.mean(axis=1)], axis=1).astype(np.float32) * 4


def _sampled_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: at most ``SAMPLED_CHUNKS`` random chunks of each text, end to end."""
    for part in T.pieces(batches, "text"):
        chunks, begins = chunks_of(part["text"])
        picked = [a + np.random.default_rng(b - a).permutation(b - a)[:SAMPLED_CHUNKS] for a, b in zip(begins, [*begins[1:], len(chunks)])]
        yield pa.RecordBatch.from_arrays([part["id"], part["label"], pa.array([chunks[p].tobytes() for p in picked], pa.binary())], ["id", "label", "chunks"])


def train(texts: list[bytes], labels: np.ndarray, steps: int = 400, batch: int = 48, rate: float = 0.01, seed: int = 1) -> Network:
    """Fit the network by Adam, each class weighted alike; a text is given as its chunks end to end, and each step sees a random few."""
    rng = np.random.default_rng(seed)
    net = Network(
        rng.normal(0, 0.15, (WIDTH * 8 + 1, FILTERS)).astype(np.float32),
        rng.normal(0, 0.3, (FILTERS + 3, HIDDEN)).astype(np.float32),
        rng.normal(0, 0.3, HIDDEN + 1).astype(np.float32),
    )
    weights = [net.filters, net.hidden, net.output]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
    chunks = np.frombuffer(b"".join(texts), np.uint8).reshape(-1, CHUNK)
    counts, step = np.array([len(t) // CHUNK for t in texts]), 0
    begins = np.cumsum(counts) - counts
    for _ in range(-(-steps * batch // len(texts))):
        order = rng.permutation(len(texts))
        for docs in np.array_split(order, max(1, len(order) // batch)):
            taken = [begins[d] + rng.permutation(counts[d])[:TRAINING_CHUNKS] for d in docs]
            rows = np.cumsum([0, *map(len, taken[:-1])])
            part = chunks[np.concatenate(taken)]
            bits = _bits(part)
            answers = net.answers(bits)
            seen = np.hstack([answers.mean(axis=1), _echo(part), np.ones((len(part), 1), np.float32)])
            units = np.maximum(seen @ net.hidden, 0)
            best = np.stack([a + units[a:b].argmax(axis=0) for a, b in zip(rows, [*rows[1:], len(part)])])
            pooled = np.take_along_axis(units, best, axis=0)
            score = 1 / (1 + np.exp(-(pooled @ net.output[:-1] + net.output[-1])))
            wrong = ((score - labels[docs]) * balance[docs] / len(docs)).astype(np.float32)
            to_units = np.zeros_like(units)
            np.add.at(to_units, (best, np.arange(HIDDEN)), wrong[:, None] * net.output[:-1])
            to_units *= units > 0
            to_answers = (to_units @ net.hidden[:FILTERS].T)[:, None, :] / bits.shape[1] * (answers > 0)
            flat = to_answers.reshape(-1, FILTERS)
            slopes = [
                np.vstack([bits.reshape(-1, WIDTH * 8).T @ flat, flat.sum(axis=0)]), seen.T @ to_units, np.append(wrong @ pooled, wrong.sum()),
            ]
            step += 1
            for w, slope, (first, second) in zip(weights, slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.01 * (slope**2 - second)
                w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-7)
    return net


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = PER_CLASS) -> Network | None:
    """A network fitted on at most ``per_class`` labelled texts of each class; none without both classes.

    Long texts are fitted by ``SAMPLED_CHUNKS`` of their chunks, which the tasks
    pick, so that the sample's size is bounded in bytes as well as in texts.
    """
    texts = labelled_texts(docs, labels, label, per_class)
    shape = f"id {texts.schema['id'].dataType.simpleString()}, label int, chunks binary"
    rows = texts.mapInArrow(_sampled_chunks, shape).orderBy("id", "label").collect()
    truth = np.array([r.label for r in rows], np.float32)
    return train([bytes(r.chunks) for r in rows], truth) if len(set(truth.tolist())) == 2 else None


def score_quality(docs: DataFrame, network: Network | None, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of label 1 (a column of that name is replaced).

    Null texts count as empty; without a network every score is 0.5.
    """
    own = docs.drop("score")
    schema = own.withColumn("score", F.lit(0.5)).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.pieces(batches, text_column):
            scores = network.scores(*chunks_of(part[text_column])) if network else np.full(part.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([*(part[c] for c in names[:-1]), pa.array(scores.astype(np.float64))], names)

    return own.mapInArrow(run, schema)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(fold("doc_id", 5) != 0)
    scored = score_quality(docs, fit_quality(docs, labels)).select("doc_id", "score")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
