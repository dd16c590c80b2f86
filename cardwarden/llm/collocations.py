"""Phrases of two to four words that occur together more often than their parts suggest.

Candidates grow level by level: a pair can only be frequent if both words are, a
longer phrase only if all its pairs are.  What is frequent so far travels as a bit
field of fixed size, which may let a few rare phrases pass but loses none.  The
candidates that may reach the minimum go into double-array tries of bounded size;
tasks move the states of all text positions down a trie at once, level by level, and
count the states that end a phrase.  Sums over all tasks are the exact counts.

Words are 64-bit hashes of their language and lower-case bytes until the very end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden.llm import text_batches as T

MIN_COUNT = 30
TOP = 2000
LONGEST = 4
BITS = 1 << 24
TRIE_PHRASES = 500_000  # phrases in one trie; further ones take further passes over the texts
_TEXT_BYTES = 1 << 20
_POSITIONS = 2_000_000  # phrase positions a task sums up before it passes them on

_ENDS_PIECE, _IN_WORD = np.zeros(256, bool), np.ones(256, bool)
_ENDS_PIECE[list(b".,;:!?\n\x0b\x0c\r")] = True
_IN_WORD[list(b".,;:!?\n\x0b\x0c\r \t")] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_HALF = np.uint64(0xFFFFFFFF)
_WORDS = ["a", "b", "c", "d"]  # columns of a phrase's word hashes, 0 where it has ended
_PAIRS = ["first", "second"]
_BLOCK = 4096  # phrases whose counts travel together


@dataclass
class Words:
    """The words of some texts in order; ``joined[i]`` says whether word i and the next one lie in one piece."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    joined: np.ndarray
    rows: np.ndarray


def read_words(texts: pa.Array, languages: pa.Array) -> Words:
    data, bounds = T.text_bytes(texts)
    data = _LOWER[data]
    inside = _IN_WORD[data]
    starts, ends, cuts = T.segments(inside, bounds)
    rows = np.repeat(np.arange(len(texts)), np.diff(cuts))
    coded = languages.dictionary_encode()
    *_, names, _ = T.words(pa.array([f"l{name}".encode().hex() for name in coded.dictionary.to_pylist()], pa.string()))
    hashes = T.run_hashes(data, inside, starts, ends)
    if len(hashes):
        hashes = T.mix(hashes ^ names[coded.indices.to_numpy()[rows]]) | np.uint64(1)  # never 0, nor is its lower half
    pieces = np.cumsum(_ENDS_PIECE[data])[starts] if len(starts) else starts
    joined = np.zeros(len(starts), bool)
    joined[:-1] = (pieces[1:] == pieces[:-1]) & (rows[1:] == rows[:-1])
    return Words(data, starts, ends, hashes, joined, rows)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in T.pieces(batches, "text", _TEXT_BYTES):
        w = read_words(part["text"], part["lang"])
        hashes, at, counts = np.unique(w.hashes, return_index=True, return_counts=True)
        texts = [w.data[a:b].tobytes() for a, b in zip(w.starts[at].tolist(), w.ends[at].tolist())]
        words = pa.array(texts, pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([part["lang"].take(pa.array(w.rows[at])), words, pa.array(hashes.view(np.int64)), pa.array(counts)], ["lang", "word", "hash", "n"])


# --- candidates -----------------------------------------------------------------

def _joint(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Two words in one number, by the lower halves of their hashes."""
    return (first & _HALF) << np.uint64(32) | second & _HALF


def _bit_field(spark: SparkSession, hashes: DataFrame):
    """A broadcast field of ``BITS`` bits with one set for each value of the column ``hash``; it never grows."""
    rows = hashes.select(F.col("hash").bitwiseXOR(F.shiftrightunsigned("hash", 35)).alias("hash"))
    slot = F.shiftrightunsigned("hash", 7).bitwiseAND(F.lit(BITS // 64 - 1)).alias("slot")
    bits = F.expr("bit_or(shiftleft(1L, cast(shiftright(hash, 1) & 63 as int)))").alias("bits")
    field = np.zeros(BITS // 64, np.int64)
    for row in rows.groupBy(slot).agg(bits).toLocalIterator():  # at most BITS / 64 rows
        field[row.slot] = row.bits
    return spark.sparkContext.broadcast(field.view(np.uint64))


def _is_set(field: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(35)) >> np.uint64(1)  # the lowest bit is always set
    words = field[(hashes >> np.uint64(6)) & np.uint64(len(field) - 1)]
    return (words >> (hashes & np.uint64(63)) & np.uint64(1)).astype(bool)


def _pair_places(w: Words, field: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Where pairs of frequent words start."""
    frequent = _is_set(field, w.hashes)
    return [(2, np.flatnonzero(w.joined[:-1] & frequent[:-1] & frequent[1:]))]


def _longer_places(w: Words, field: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Where three and four words start whose pairs are all frequent."""
    frequent = w.joined[:-1] & _is_set(field, _joint(w.hashes[:-1], w.hashes[1:]))
    three = frequent[:-1] & frequent[1:]
    return [(3, np.flatnonzero(three)), (4, np.flatnonzero(three[:-1] & frequent[2:]))]


def _proposals(field, places: Callable, longest: int, least: int):
    """Task function: phrases that may be frequent, two words in one number, and how far each takes the minimum."""
    width = longest // 2

    def summed(blocks: list[np.ndarray]) -> pa.RecordBatch:
        phrases = np.concatenate([np.zeros((width, 0), np.uint64), *blocks], axis=1)
        order = np.lexsort(phrases)
        phrases = phrases[:, order]
        new = np.ones(len(order), bool)
        new[1:] = (phrases[:, 1:] != phrases[:, :-1]).any(axis=0)
        at = np.flatnonzero(new)
        counts = np.diff(np.append(at, len(order)))
        return pa.RecordBatch.from_arrays([*[pa.array(two[at].view(np.int64)) for two in phrases], pa.array(np.minimum(counts, least))], [*_PAIRS[:width], "reached"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, held = [], 0
        for part in T.pieces(batches, "text", _TEXT_BYTES):
            w = read_words(part["text"], part["lang"])
            if len(w.hashes) < 2:
                continue
            for size, at in places(w, field.value):
                words = [w.hashes[at + k] if k < size else np.zeros(len(at), np.uint64) for k in range(longest)]
                blocks.append(np.stack([_joint(*words[k : k + 2]) for k in range(0, longest, 2)]))
                held += len(at)
            if held > _POSITIONS:
                yield summed(blocks)
                blocks, held = [], 0
        yield summed(blocks)

    return run


def _spelt_out(proposed: DataFrame, frequent: DataFrame) -> DataFrame:
    """Proposals as four whole hashes.  Words that share half a hash all get a candidate; those that are none count too little."""
    halves = [F.shiftrightunsigned("first", 32), F.col("first").bitwiseAND(F.lit(int(_HALF))), F.shiftrightunsigned("second", 32), F.col("second").bitwiseAND(F.lit(int(_HALF)))]
    out = proposed.select(*[half.alias(f"half_{c}") for half, c in zip(halves, _WORDS)])
    for c in _WORDS:
        out = out.join(frequent.select(F.col("hash").bitwiseAND(F.lit(int(_HALF))).alias(f"half_{c}"), F.col("hash").alias(c)), f"half_{c}", "left")
    return out.select(*[F.coalesce(c, F.lit(0)).alias(c) for c in _WORDS])


# --- counting -------------------------------------------------------------------

class DoubleArrayTrie:
    """Phrases over a large alphabet: the child of state s for code c is ``base[s] + c`` if ``check`` there names s.

    Codes count from 1; state 0 is the root.
    """

    def __init__(self, phrases: np.ndarray):
        """``phrases``: an array of word hashes with ``LONGEST`` rows, 0 where a phrase has ended."""
        self.phrases = phrases
        self.alphabet = np.unique(phrases[phrases > 0])
        codes = np.where(phrases > 0, np.searchsorted(self.alphabet, phrases) + 1, 0)
        self.base = np.zeros(len(self.alphabet) + 1, np.int32)
        self.check = np.full(len(self.alphabet) + 1, -1, np.int32)
        self._rng = np.random.default_rng(11)
        states = np.zeros(phrases.shape[1], np.int64)
        for depth, code in enumerate(codes):
            alive = np.flatnonzero(code)
            edges = np.unique(states[alive] << 32 | code[alive])
            if depth == 0:
                self.check[edges] = 0  # the root's children lie at their codes
            elif len(edges):
                self._place(edges >> 32, edges & 0xFFFFFFFF)
            states[alive] = self.base[states[alive]] + code[alive]
        self.phrase_at = np.full(len(self.base), -1, np.int32)
        self.phrase_at[states] = np.arange(phrases.shape[1])

    def _grow(self, size: int) -> None:
        self.base = np.concatenate([self.base, np.zeros(size, np.int32)])
        self.check = np.concatenate([self.check, np.full(size, -1, np.int32)])

    def _place(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Find a base for every parent at which its children's places are free; those with many children choose first."""
        width = len(self.alphabet) + 1
        self._grow(4 * len(codes) + width)
        nodes, first, counts = np.unique(parents, return_index=True, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        large = order[: np.count_nonzero(counts > 3)]
        for node, start, count in zip(nodes[large].tolist(), first[large].tolist(), counts[large].tolist()):
            own = codes[start : start + count]
            for _ in range(8):
                bases = self._rng.integers(0, len(self.base) - width, 32)
                free = (self.check[bases[:, None] + own] < 0).all(axis=1)
                if free.any():
                    base = int(bases[free.argmax()])
                    break
            else:
                base = len(self.base)
                self._grow(2 * width)
            self.base[node] = base
            self.check[base + own] = node
        left = np.isin(parents, nodes[order[len(large) :]])
        parents, codes = parents[left], codes[left]
        while len(parents):  # all small ones try at once; those that meet try again
            nodes, which = np.unique(parents, return_inverse=True)
            places = self._rng.integers(0, len(self.base) - width, len(nodes))[which] + codes
            free = self.check[places] < 0
            self.check[places[free]] = parents[free]
            held = free & (self.check[places] == parents)
            fits = np.bincount(which, weights=~held, minlength=len(nodes)) == 0
            self.check[places[held & ~fits[which]]] = -1
            done = fits[which]
            self.base[parents[done]] = places[done] - codes[done]
            parents, codes = parents[~done], codes[~done]

    def count(self, w: Words) -> np.ndarray:
        """How often each phrase occurs."""
        total = np.zeros(self.phrases.shape[1], np.int64)
        if not len(w.hashes):
            return total
        codes = np.minimum(np.searchsorted(self.alphabet, w.hashes), len(self.alphabet) - 1)
        codes = np.where(self.alphabet[codes] == w.hashes, codes + 1, 0)
        at = np.flatnonzero((codes > 0) & (self.check[codes] == 0))
        states = codes[at]
        for depth in range(1, LONGEST):
            follows = w.joined[at + depth - 1]
            at, states = at[follows], states[follows]
            code = codes[at + depth]
            following = self.base[states] + code
            moves = (code > 0) & (self.check[following] == states)
            at, states = at[moves], following[moves]
            ended = self.phrase_at[states]
            total += np.bincount(ended[ended >= 0], minlength=len(total))
        return total


def _phrase_counts(trie):
    """Task function: how often each phrase occurs in the task's texts, in blocks of phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(trie.value.phrases.shape[1], np.int64)
        for part in T.pieces(batches, "text", _TEXT_BYTES):
            total += trie.value.count(read_words(part["text"], part["lang"]))
        blocks = [(i, total[start : start + _BLOCK]) for i, start in enumerate(range(0, len(total), _BLOCK))]
        blocks = [(i, counts.astype("<u4" if counts.max() < 1 << 32 else "<u8").tobytes(), len(counts)) for i, counts in blocks if counts.any()]
        yield pa.RecordBatch.from_pylist([{"block": i, "phrases": n, "counts": counts} for i, counts, n in blocks], pa.schema({"block": pa.int32(), "phrases": pa.int32(), "counts": pa.binary()}))

    return run


def _summed_counts(trie):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, block = np.zeros(0, np.int64), 0
        for batch in batches:
            for block, phrases, counts in zip(*(batch[c].to_pylist() for c in ("block", "phrases", "counts"))):
                total = (total if len(total) else np.zeros(phrases, np.int64)) + np.frombuffer(counts, f"<u{len(counts) // phrases}")
        found = np.flatnonzero(total)
        words = trie.value.phrases[:, block * _BLOCK + found]
        yield pa.RecordBatch.from_arrays([*[pa.array(word.view(np.int64)) for word in words], pa.array(total[found])], [*_WORDS, "n"])

    return run


def count_phrases(texts: DataFrame, candidates: DataFrame, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """``a, b, c, d, n``: the exact number of occurrences of each candidate, a trie at a time."""
    spark = texts.sparkSession
    tries = -(-candidates.count() // trie_phrases)
    total = spark.createDataFrame([], "a bigint, b bigint, c bigint, d bigint, n bigint")
    for number in range(tries):
        own = candidates.where(F.pmod(F.xxhash64(*_WORDS), F.lit(tries)) == number).toArrow()
        if own.num_rows:
            trie = spark.sparkContext.broadcast(DoubleArrayTrie(np.stack([c.to_numpy().view(np.uint64) for c in own.columns])))
            found = texts.mapInArrow(_phrase_counts(trie), "block int, phrases int, counts binary")
            total = total.unionByName(T.written(found.groupBy("block").applyInArrow(_summed_counts(trie), total.schema), f"phrase-counts-{number}"))
            trie.unpersist()
    return total


# --- scores ---------------------------------------------------------------------

def _ratio(count: Column, parts: Column) -> Column:
    """floor(2,000,000 * count / parts), exact beyond 64 bits."""
    return F.call_function("div", count.cast("decimal(20,0)") * F.lit(2_000_000).cast("decimal(10,0)"), parts.cast("decimal(20,0)"))


def collocations(docs: DataFrame, text_column: str = "text", language_column: str = "lang", least: int = MIN_COUNT, top: int = TOP, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts fall into pieces at punctuation and line ends, and phrases lie within one
    piece.  ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut,
    ``n`` all words of the language; the score is 2,000,000 a / (l + r), rounded
    down.  A phrase inside a longer one that has at least 80 % of its count is left
    out.  Null texts count as empty, a null language is named ``und``, and repeated
    rows count each time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_column).alias("text"), F.coalesce(F.col(language_column), F.lit("und")).alias("lang"))
    counted = texts.mapInArrow(_word_counts, "lang string, word string, hash bigint, n bigint")
    words = T.written(counted.groupBy("lang", "word", "hash").agg(F.sum("n").alias("n")), "words")
    frequent = words.where(F.col("n") >= least)

    def proposed(known: DataFrame, places: Callable, longest: int) -> DataFrame:
        columns = _PAIRS[: longest // 2]
        found = texts.mapInArrow(_proposals(_bit_field(spark, known), places, longest, least), ", ".join(f"{c} bigint" for c in [*columns, "reached"]))
        may_be = found.groupBy(*columns).agg(F.sum("reached").alias("reached")).where(F.col("reached") >= least)
        return T.written(may_be.select(*columns), f"phrases-of-{longest}")

    pairs = proposed(frequent.select("hash"), _pair_places, 2)
    longer = proposed(pairs.select(F.col("first").alias("hash")), _longer_places, 4)
    candidates = T.written(_spelt_out(pairs.withColumn("second", F.lit(0).cast("bigint")).unionByName(longer), frequent), "candidates")
    counts = count_phrases(texts, candidates, trie_phrases).where(F.col("n") >= least)
    phrases = T.written(counts.select(F.filter(F.array(*_WORDS), lambda x: x != 0).alias("words"), F.col("n").alias("a")), "phrases")

    parts = phrases.select("words", F.col("a").alias("n")).unionByName(frequent.select(F.array("hash").alias("words"), "n"))
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut"))
    cut = cut.select("words", "a", "cut", F.slice("words", F.lit(1), F.col("cut")).alias("left"), F.slice("words", F.col("cut") + 1, F.size("words")).alias("right"))
    cut = cut.join(parts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left").join(parts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
    weakest = cut.groupBy("words", "a").agg(F.min(F.struct(_ratio(F.col("a"), F.col("l") + F.col("r")).alias("score"), "cut", "l", "r")).alias("weakest"))

    inner = F.expr("flatten(transform(sequence(2, size(words) - 1), k -> transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))")
    held = phrases.where(F.size("words") > 2).select(F.explode(inner).alias("words"), "a").groupBy("words").agg(F.max("a").alias("longer"))
    kept = weakest.join(held, "words", "left").where(F.col("longer").isNull() | (F.col("longer") * 5 < F.col("a") * 4))

    spelt = kept.select("words", F.posexplode("words").alias("place", "hash")).join(frequent.select("lang", "word", "hash"), "hash")
    spelt = spelt.groupBy("words").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("spelt"))
    named = kept.join(spelt, "words").select("lang", F.concat_ws(" ", F.col("spelt.word")).alias("phrase"), "a", "weakest.l", "weakest.r", "weakest.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))  # a row per language
    return named.withColumn("rank", rank).where(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{tables}/documents.parquet").select("text", "lang"))
