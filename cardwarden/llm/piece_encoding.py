"""Exact encoding with a merge-type sentencepiece model, by backtracking instead of merging.

The text is covered from the left with the longest piece that fits.  Two
neighbouring pieces may stand together only if merging their joined text gives
the same two pieces back; a text has exactly one cover in which all neighbours
may, and that cover is the model's encoding.  Where no piece fits, the last one
is taken back and its end marked as failed in a bit field, so no position is
tried twice.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm import text_batches as T

SPACE = "▁"
REMEMBERED = 400_000


class PieceEncoder(dict):
    """Encodes whole texts; as a dict, it holds the ids of words met before as ``"12,7,"``."""

    def __init__(self, path: str):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.ids, self.scores, self.bytes = {}, {}, {}
        self.matcher = ahocorasick.Automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            if self.model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i)):
                self.ids[piece], self.scores[piece] = i, self.model.get_score(i)
                self.matcher.add_word(piece, piece)
        self.matcher.make_automaton()
        self.chars = {c for piece in self.ids for c in piece if c in self.ids}
        self.joints = {piece[i : i + 2] for piece in self.ids for i in range(len(piece) - 1)}

    def merged(self, text: str) -> list[str]:
        """The pieces that merging gives: the best-scored neighbours first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left, right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def cover(self, text: str) -> list[str]:
        """The encoding of a stretch of known characters."""
        fitting: list[list[str]] = [[] for _ in text]
        for end, piece in self.matcher.iter(text):
            fitting[end + 1 - len(piece)].append(piece)  # shorter pieces end earlier and so come first
        chosen: list[str] = []
        tried = [len(fitting[0])]
        at, failed = 0, 0
        while at < len(text):
            k = tried[-1] - 1
            if k < 0:
                if not chosen:
                    return self.merged(text)
                failed |= 1 << at
                tried.pop()
                at -= len(chosen.pop())
                continue
            tried[-1] = k
            piece = fitting[at][k]
            end = at + len(piece)
            if not failed >> end & 1 and self.compatible(chosen[-1] if chosen else "", piece):
                chosen.append(piece)
                at = end
                tried.append(len(fitting[at]) if at < len(text) else 0)
        return chosen

    def encode_part(self, text: str) -> str:
        out, start = [], 0
        for i, c in enumerate(text + "\0"):
            if i == len(text) or c not in self.chars:
                if i > start:
                    out += [self.ids[piece] for piece in self.cover(text[start:i])]
                if i < len(text):
                    out += [self.bytes[b] for b in c.encode()] if self.bytes else [self.model.unk_id()]
                start = i + 1
        return "".join(f"{i}," for i in out)

    def __missing__(self, word: str) -> str:
        if len(self) >= REMEMBERED:
            self.clear()
        # two characters that no piece has side by side are never merged over
        head, line, tail = word.partition("\n")
        if line and head and tail and "\n" not in self.chars:
            return self[head] + self[line] + self[tail]
        if len(word) > 1 and word[-1] in ".,;:!?" and word[-2:] not in self.joints:
            ids = self[word[:-1]] + self[word[-1]]
        else:
            ids = self.encode_part(word)
        self[word] = ids
        return ids

    def __call__(self, text: str) -> str:
        """The ids of ``text`` in decimal, each followed by a comma."""
        text = self.model.normalize(text)
        # no piece goes on from another character into a space mark, so each run of marks opens a part of its own
        parts = text.split(SPACE)
        if "" in parts[1:]:
            return "".join(map(self.encode_part, re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", text)))
        return (self[parts[0]] if parts[0] else "") + "".join([self[SPACE + part] for part in parts[1:]])


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``piece_ids`` (decimal ids joined by commas), ``n_tokens`` and ``decoded``.

    ``model`` is the path of a sentencepiece merge model that every executor can
    open.  A null or empty text has no ids and decodes to an empty text.  Columns
    with the new names are replaced; rows are otherwise passed on as they are.
    """
    own = docs.drop("piece_ids", "n_tokens", "decoded")
    schema = own.withColumns(
        {"piece_ids": F.lit("").cast("string"), "n_tokens": F.lit(0).cast("bigint"), "decoded": F.lit("").cast("string")}
    ).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for part in T.pieces(batches, text_column):
            found = [encoder(text or "")[:-1] for text in part[text_column].to_pylist()]
            ids = [np.fromstring(x, np.int32, sep=",").tolist() if x else [] for x in found]
            new = [pa.array(found, pa.string()), pa.array([len(x) for x in ids], pa.int64()), pa.array([encoder.model.decode(x) for x in ids], pa.string())]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in names[:-3]), *new], names)

    return own.mapInArrow(run, schema)


def documents_as_pieces(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how many pieces encode it, and digests of the ids and of the text they decode to."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(docs, model).select(
        "doc_id", "n_tokens", F.sha2("piece_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
