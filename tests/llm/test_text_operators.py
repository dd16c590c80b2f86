"""Text operators against plain-Python versions on small invented rows: nulls, empty and long texts, repeats, clashing names."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardwarden.llm import fingerprints, near_duplicates, packing, piece_encoding, substring_dedup, token_files
from cardwarden.llm.text_batches import scratch_path

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = [f"w{i}" for i in range(40)] + ["Straße,", "日本", "don't", "x.\ny"]


def made_up_docs():
    """Invented documents with shared passages, copies, near copies and odd rows."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage, base = text(60), text(200).split(" ")
    near = base[:]
    near[100] = "changed"
    texts = [None, "", "  \n ", "one", text(5000), text(30) + " " + passage, passage + "\n" + text(20), " ".join(base), " ".join(near), " ".join(base), "a  b", passage]
    return [(i * 3 + 1, t, f"s{i % 3}" if i else None, "kept") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), "doc_id long, text string, source string, n_words string").repartition(3)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_equal_a_word_by_word_search(docs):
    rows = {i: words(t) for i, t, *_ in made_up_docs()}
    got = {r.doc_id: r for r in substring_dedup.remove_repeated_passages(docs, shortest=13).collect()}
    assert len(got) == len(rows)
    first = {}
    for i, w in sorted(rows.items()):
        for a in range(len(w) - 49):
            first.setdefault(tuple(w[a : a + 50]), i)
    for i, w in rows.items():
        gone = {b for a in range(len(w) - 49) if first[tuple(w[a : a + 50])] < i for b in range(a, a + 50)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert words(got[i].kept_text) == [x for b, x in enumerate(w) if b not in gone]


def test_near_duplicates_equal_all_pairs(docs, monkeypatch):
    sets = {}
    for i, t, *_ in made_up_docs():
        w = words(t)
        sets[i] = frozenset(tuple(w[a : a + 5]) for a in range(max(1, len(w) - 4))) if w else None
    alike = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    for block in (500_000, 100):  # whole groups, and groups cut into blocks
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
        for r in near_duplicates.near_duplicate_classes(docs).collect():
            near = [i for i, s in sets.items() if alike(s, sets[r.doc_id])]
            assert r.class_id == min([*near, r.doc_id])
            assert r.n_links == len({sets[i] for i in near} - {sets[r.doc_id]})


def test_pieces_equal_the_library(docs):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in piece_encoding.encode_pieces(docs, model).collect():
        ids = library.encode(r.text or "")
        assert (r.piece_ids, r.n_tokens, r.decoded) == (",".join(map(str, ids)), len(ids), library.decode(ids))
    encoder, rng = piece_encoding.piece_encoder(model), random.Random(5)
    parts = ["a", "Bc", " ", "  ", "\n", ",", ".", "é", "<s>", "▁", "🙂", "the", "ing", "ion", "    ", "日本", "=="]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert encoder(text) == "".join(f"{i}," for i in library.encode(text))


def test_token_files_hold_all_ids_in_order(spark, docs):
    path, file = scratch_path(spark, "test-token-files"), os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    token_files.write_token_files(docs, path, file, end_id=2)
    got = {r.doc_id: r for r in token_files.read_token_checksums(spark, path).collect()}
    index = {r.doc_id: (r.start, r.n_tokens) for r in token_files.read_token_index(spark, path).collect()}
    library, before = Tokenizer.from_file(file), 0
    for i, text, *_ in made_up_docs():
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (before, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        assert index[i] == (before, len(ids))
        before += len(ids)


def test_packing_loses_no_token_and_fills_sequences(docs):
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(file)
    left = {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t, *_ in made_up_docs()}
    sequences = {}
    for p in packing.pack_documents(docs, file, end_id=1, length=64, bucket_tokens=5000).orderBy("doc_id", "start").collect():
        part = np.frombuffer(p.ids, "<u4").tolist()
        assert part == left[p.doc_id][: p.length]
        left[p.doc_id] = left[p.doc_id][p.length :]
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert not any(left.values())
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends
            ends += length
        assert ends <= 64 and ends & (ends - 1) == 0


def test_sources_are_served_by_their_shares():
    queues = {"a": [10] * 300, "b": [25] * 40, "c": [100] * 10}
    shares = {s: sum(q) / 5000 for s, q in queues.items()}
    served, total = dict.fromkeys(queues, 0), 0
    for source, place in packing.serving_order(queues, shares, {}, 200):
        served[source] += queues[source][place]
        total += queues[source][place]
        assert all(abs(served[s] - shares[s] * total) <= 300 for s in served)
    assert total == 5000


def test_target_shares_hold_in_every_bucket_until_a_source_runs_out(spark):
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    rows = [(i, f"word {i} " * 12, "rare" if i % 10 == 0 else "common") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    buckets = {}
    for p in packing.pack_documents(docs, file, 1, length=256, shares={"rare": 0.5, "common": 0.5}, bucket_tokens=30_000).collect():
        buckets.setdefault(p.sequence_id >> 32, []).append((p.sequence_id, p.offset, p.source, p.length))
    assert len(buckets) >= 4
    for pieces in buckets.values():
        left, served = sum(n for *_, s, n in pieces if s == "rare"), {"rare": 0, "common": 0}
        for *_, source, n in sorted(pieces):
            served[source] += n
            if served["rare"] == left:
                break
            assert abs(served["rare"] - served["common"]) <= 4 * 256


def test_fingerprints_recover_what_differs(docs):
    rows = sorted(made_up_docs(), reverse=True, key=lambda r: r[0])
    got = {r.doc_id: r for r in fingerprints.fingerprint_neighbours(docs).collect()}
    passages = lambda t: {int(x) for x in fingerprints.passage_digests([t])[0]}
    for (i, text, *_), (_, following, *_) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        edited = fingerprints.edited_text(text, following)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        for value, other in ((got[i].near_edited, edited), (got[i].near_next, following)):
            a, b = passages(text), passages(other)
            assert value == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
    by_text = {}
    for i, text, *_ in rows:
        assert by_text.setdefault(text or "", got[i].fingerprint) == got[i].fingerprint


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("doc_id < 0")
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    for result in (
        substring_dedup.remove_repeated_passages(none), near_duplicates.near_duplicate_classes(none), fingerprints.fingerprint_neighbours(none),
        packing.pack_documents(none, file, 1), piece_encoding.encode_pieces(none, os.path.join(TOKENIZERS, "piece_bpe_32k.model")),
    ):
        assert result.count() == 0


def test_null_and_repeated_ids_do_not_fail(docs):
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") > 10, F.lit(7)).when(F.col("doc_id") > 5, F.col("doc_id")))
    file = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    assert substring_dedup.remove_repeated_passages(odd).count() == 12
    assert near_duplicates.near_duplicate_classes(odd).count() == 12
    assert fingerprints.fingerprint_neighbours(odd).count() == 12
    assert packing.pack_documents(odd, file, 1).where("start = 0").count() == 12
