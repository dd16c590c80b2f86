"""Token ids of a corpus in Parquet files, laid out for selective reads.

Documents lie in ascending id order over all files.  Each row has its ids as a
list column (dictionary-encoded, so about two bytes an id), its number of ids
and the ids before it in its file; the small columns are delta-encoded and can
be read without touching the ids.  Small row groups and pages, with the page
index that the writer adds, let a reader fetch a few documents only.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden.llm import text_batches as T
from cardwarden.llm.word_cache import text_encoder

LAYOUT = {
    "parquet.writer.version": "v2",  # delta encoding for integers that need no dictionary
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text and write ``doc_id, n_tokens, start_in_file, ids`` to the new folder ``path``.

    ``tokenizer`` is the path of a ``tokenizers`` file; ``end_id`` closes each
    document.  A null text counts as empty.  Null ids come first; rows with equal
    ids lie side by side, in an order that depends on their texts only.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = text_encoder(tokenizer), 0
        for part in T.pieces(batches, "text"):
            rows = [encoder(text or "") + end for text in part["text"].to_pylist()]
            counts = np.array([len(r) // 4 for r in rows])
            starts = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            ids = T.lists(np.frombuffer(b"".join(rows), "<i4"), counts, pa.int32())
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts), pa.array(starts), ids], ["doc_id", "n_tokens", "start_in_file", "ids"])

    order = [F.col("doc_id"), F.xxhash64("text")]
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows.mapInArrow(encode, f"doc_id {kind}, n_tokens bigint, start_in_file bigint, ids array<int>").write.options(**LAYOUT).parquet(path)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens`` of every document, without reading any ids; ``start`` counts over all files."""
    return _with_starts(spark.read.parquet(path).select("doc_id", "n_tokens", "start_in_file", F.col("_metadata.file_name").alias("file")), spark, path)


def read_token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``, from the ids as the files hold them (unsigned 32-bit, little-endian)."""
    stored = spark.read.parquet(path).select("doc_id", "start_in_file", F.col("_metadata.file_name").alias("file"), "ids")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            flat, cuts = ids.values.to_numpy(zero_copy_only=False).astype("<u4"), ids.offsets.to_numpy()
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["start_in_file"], batch["file"], pa.array(np.diff(cuts), pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "start_in_file", "file", "n_tokens", "ids_crc32"],
            )

    kind = stored.schema["doc_id"].dataType.simpleString()
    return _with_starts(stored.mapInArrow(check, f"doc_id {kind}, start_in_file bigint, file string, n_tokens bigint, ids_crc32 bigint"), spark, path)


def _with_starts(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file")).agg(F.sum("n_tokens").alias("size"))
    # names of part files ascend with the id ranges; the table has one short row a file, which bounds what is broadcast
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    extra = [c for c in rows.columns if c not in ("doc_id", "start_in_file", "file", "n_tokens")]
    return rows.join(F.broadcast(offsets), "file").select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", *extra)


def document_token_files(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token files of all documents and return each document's place and checksum, read back from them."""
    path = T.scratch_path(spark, "token-files")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    write_token_files(docs, path, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return read_token_checksums(spark, path)
