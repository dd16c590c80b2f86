"""Phrase counts, scores and ranks equal those of a plain count of all word sequences."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from cardwarden.llm.collocations import DoubleArrayTrie, collocations, document_collocations, read_words


def _model(rows, least=30, top=2000):
    """``rows``: text and language.  Returns the expected rows of all languages, in order."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^ \t]+", piece)
            for k in range(1, 5):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(k)]))
    out = []
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        phrases = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        longer = Counter()
        for p, c in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], c)
        found = []
        for p, a in phrases.items():
            if 100 * longer[p] < 80 * a:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def test_odd_texts_ties_and_several_tries(spark):
    rng = random.Random(5)
    words = ["The", "the", "été", "a", "b", "x-y", "😀", "to"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\n", ",", " "]) for _ in range(60)), rng.choice(["en", "fr", None])) for _ in range(200)]
    rows += [(None, "en"), ("", "en"), ("   ", None), ("z z z z z z " * 20, "de"), ("solo", "es"), ("q r s t. " * 40, "de"), ("q r " * 9, "de")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    for least, top, trie_phrases in ((30, 2000, 500_000), (5, 40, 300)):
        found = collocations(docs, least=least, top=top, trie_phrases=trie_phrases)
        assert sorted(tuple(r) for r in found.collect()) == _model(rows, least, top)
    assert collocations(docs.limit(0)).collect() == []


def test_sample_documents(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text", "lang").collect()]
    expected = _model(rows)
    assert expected and sorted(tuple(r) for r in document_collocations(spark, sf0001).collect()) == expected


def test_trie_counts_phrases_with_many_and_few_followers():
    rng = np.random.default_rng(3)
    text = " ".join(f"w{x}" for x in np.minimum(rng.zipf(1.3, 60_000), 3000))
    w = read_words(pa.array([text]), pa.array(["en"]))
    phrases = set()
    for k in (2, 3, 4):
        phrases |= {tuple(w.hashes[i:i + k].tolist()) + (0,) * (4 - k) for i in range(0, len(w.hashes) - 4, 2)}
    phrases = np.array(sorted(phrases), np.uint64).T.copy()
    counted = DoubleArrayTrie(phrases).count(w)
    plain = Counter(tuple(w.hashes[i:i + k].tolist()) for k in (2, 3, 4) for i in range(len(w.hashes) - k + 1))
    assert counted.tolist() == [plain[tuple(x for x in p if x)] for p in phrases.T.tolist()]
