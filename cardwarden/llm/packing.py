"""Pack documents into fixed-length training sequences with a controlled mixture of sources.

Sources are queues.  Deficit round-robin credits each queue, once a window, with
its target share of the window's tokens; a queue sends its next document when
its credit covers it, so credit that a window left unused carries to the next.
The stream of documents is then cut into windows without gaps.

Tasks pack buckets of documents on their own.  What each source was owed or had
overdrawn before a bucket follows from the token counts of the earlier buckets,
so the credits also carry from one task to the next, without waiting for it.  At
most one window's tokens carry: a source that is owed more had no documents left
to send, and such credit lapses.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden.llm import text_batches as T
from cardwarden.llm.word_cache import text_encoder

LENGTH = 2048
BUCKET_TOKENS = 4_000_000
_PIECES = "doc_id {kind}, source string, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def serving_order(queues: dict[str, list[int]], shares: dict[str, float], credit: dict[str, float], window: int) -> Iterator[tuple[str, int]]:
    """Deficit round-robin: yields ``(source, position in its queue)`` until all queues are empty.

    ``queues`` holds document lengths.  When no queue can send, as many rounds
    are credited at once as the first of them needs.
    """
    waiting = {s: deque(enumerate(q)) for s, q in sorted(queues.items()) if q}
    credit = {s: credit.get(s, 0.0) for s in waiting}
    gain = {s: max(shares.get(s, 0.0), 1e-9) * window for s in waiting}
    rounds = 1
    while waiting:
        for source in list(waiting):
            queue = waiting[source]
            credit[source] += rounds * gain[source]
            while queue and queue[0][1] <= credit[source]:
                place, size = queue.popleft()
                credit[source] -= size
                yield source, place
            if not queue:
                del waiting[source]
        rounds = max(1, min((ceil((q[0][1] - credit[s]) / gain[s]) for s, q in waiting.items()), default=1))


def sequence_bounds(total: int, length: int) -> np.ndarray:
    """Where sequences begin in a stream of ``total`` tokens, and its end.

    The rest that fills no whole sequence becomes sequences of powers of two,
    the longest first, so nothing is padded.
    """
    rest = total % length
    parts = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    return np.concatenate([np.arange(0, total - rest + 1, length), total - rest + np.cumsum(parts, dtype=np.int64)]).astype(np.int64)


def _pack(length: int):
    def run(key: tuple, docs: pa.Table, state: pa.Table) -> pa.Table:
        docs = docs.combine_chunks().sort_by([("doc_id", "ascending"), ("crc", "ascending")])
        sources, sizes = docs["source"].to_pylist(), docs["n"].to_pylist()
        rows: dict[str, list[int]] = {}
        for i, s in enumerate(sources):
            rows.setdefault(s, []).append(i)
        known = state.to_pylist()
        order = serving_order(
            {s: [sizes[i] for i in at] for s, at in rows.items()},
            {x["queue"]: x["share"] for x in known}, {x["queue"]: x["credit"] for x in known}, length,
        )
        served = np.array([rows[s][i] for s, i in order])
        counts = np.array(sizes)[served]
        begins = np.cumsum(counts) - counts
        bounds = sequence_bounds(int(counts.sum()), length)
        cuts = np.unique(np.concatenate([begins, bounds]))
        lengths, cuts = np.diff(cuts), cuts[:-1]
        doc, sequence = np.searchsorted(begins, cuts, "right") - 1, np.searchsorted(bounds, cuts, "right") - 1
        start, row = cuts - begins[doc], served[doc]
        stored, wide = docs["ids"].to_pylist(), docs["wide"].to_pylist()
        ids = [np.frombuffer(stored[r], "<u4" if wide[r] else "<u2", n, a * (4 if wide[r] else 2)).astype("<u4").tobytes() for r, a, n in zip(row.tolist(), start.tolist(), lengths.tolist())]
        bucket = key[0].as_py()
        return pa.table({
            "doc_id": docs["doc_id"].take(pa.array(row)), "source": docs["source"].take(pa.array(row)), "start": start, "length": lengths,
            "ids": pa.array(ids, pa.binary()), "doc_tokens": counts[doc], "sequence_id": sequence + (bucket << 32), "offset": cuts - bounds[sequence],
        })

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = LENGTH, shares: dict[str, float] | None = None,
    id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", bucket_tokens: int = BUCKET_TOKENS,
) -> DataFrame:
    """One row for each piece of a document that lies in one sequence; each token is in exactly one piece.

    Returns ``doc_id, source, start, length, ids`` (unsigned 32-bit, little-endian),
    ``doc_tokens, sequence_id, offset``.  ``shares`` are the target proportions of
    tokens by source; without them the corpus' own proportions hold, and all
    sources last to the end.  A document is cut only where a sequence ends.  Null
    texts count as empty and give their end id; a null source counts
    as an empty name; repeated rows are packed as often as they occur.
    """
    spark, kind = docs.sparkSession, docs.schema[id_column].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for part in T.pieces(batches, "text"):
            rows = [np.frombuffer(encoder(text or "") + end, "<u4") for text in part["text"].to_pylist()]
            wide = [bool(r.max() > 0xFFFF) for r in rows]
            ids = [(r if w else r.astype("<u2")).tobytes() for r, w in zip(rows, wide)]
            new = [pa.array([len(r) for r in rows], pa.int64()), pa.array(wide), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["source"], part["crc"], *new], ["doc_id", "source", "crc", "n", "wide", "ids"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("source"), F.xxhash64(id_column, text_column).alias("crc"), F.col(text_column).alias("text"))
    encoded = T.written(rows.mapInArrow(encode, f"doc_id {kind}, source string, crc bigint, n bigint, wide boolean, ids binary"), "packing")
    total = encoded.agg(F.sum("n")).first()[0] or 0
    bucket = F.pmod(F.col("crc"), F.lit(max(1, ceil(total / bucket_tokens))))
    encoded = encoded.withColumn("bucket", bucket)

    counts = encoded.groupBy("bucket", "source").agg(F.sum("n").alias("n"))
    if shares is None:
        share = counts.groupBy("source").agg((F.sum("n") / F.lit(max(total, 1))).alias("share"))
    else:
        share = spark.createDataFrame([(s, float(x)) for s, x in shares.items()], "source string, share double")
    # a row for each bucket of some million tokens; what a source is owed: its share of all earlier buckets less its own tokens there
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    sizes = counts.groupBy("bucket").agg(F.sum("n").alias("size")).select("bucket", F.coalesce(F.sum("size").over(earlier.orderBy("bucket")), F.lit(0)).alias("before"))
    served = F.coalesce(F.sum("n").over(earlier.partitionBy("source").orderBy("bucket")), F.lit(0))
    owed = F.col("share") * F.col("before") - F.col("served")
    state = (
        counts.withColumn("served", served).join(sizes, "bucket").join(share, "source", "left")
        .withColumn("share", F.coalesce("share", F.lit(0.0)))
        .select(F.col("bucket").alias("of_bucket"), F.col("source").alias("queue"), "share", F.greatest(F.lit(-float(length)), F.least(F.lit(float(length)), owed)).alias("credit"))
    )
    return encoded.groupBy("bucket").cogroup(state.groupBy("of_bucket")).applyInArrow(_pack(length), _PIECES.format(kind=kind))


def packed_documents(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """The pieces of all documents in sequences of at most 2048 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source")
    pieces = pack_documents(docs, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
