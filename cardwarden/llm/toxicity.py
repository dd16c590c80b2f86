"""Toxicity by a weighted finite-state grammar over clauses.

Small transducers each follow one thing through a clause: insults, threats, whom
they are aimed at, negation, and reported speech.  Composed, they read a clause
word by word and add up one weight, so "you are no idiot" or a quoted insult
counts for less than an insult that is meant.  Insulting words and word stems are
learnt from labelled texts, in whatever language these are written; the small
closed word classes are listed here.

A search automaton finds the clauses worth reading; the others match nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm import text_batches as T
from cardwarden.llm.labelled import fold, labelled_texts

PER_CLASS = 4000
TERMS = 2000
STEMS = range(4, 8)  # lengths of word beginnings that may count as insulting stems

# closed word classes, English, German, French, Spanish
TARGETS = "you your he she they them him her his their people du dich dir ihr euch sie er tu toi vous ils elles il elle tú usted ustedes ellos".split()
NEGATIONS = "not no never none nobody isn't aren't don't nicht kein keine nie pas jamais aucun nunca ningún".split()
REPORTS = "said says say saying called calls wrote writes claimed quoted according reported sagte sagt schrieb dit disait écrit dijo dice escribió".split()
THREATS = "kill hurt beat destroy burn shoot stab attack murder töten schlagen tuer frapper matar golpear".split()
INTENTS = "will gonna shall must should i'll we'll werde werden vais allons voy vamos".split()

_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_END = re.compile(r"[.!?;\n]")


@dataclass(frozen=True)
class Transducer:
    """Reads word classes; each step gives the next state and a weight. Other classes lead to ``rest[state]``."""

    steps: dict[tuple[int, str], tuple[int, float]]
    rest: dict[int, int] = field(default_factory=dict)

    def step(self, state: int, symbol: str) -> tuple[int, float]:
        return self.steps.get((state, symbol)) or (self.rest.get(state, state), 0.0)


def within(opening: str, closing: str, words: int, weight: float, both_ways: bool = False) -> Transducer:
    """Gives ``weight`` when ``closing`` follows ``opening`` after at most ``words`` others, or also the other way round."""
    steps: dict[tuple[int, str], tuple[int, float]] = {}
    rest: dict[int, int] = {}
    pairs = [(opening, closing, 0)] + [(closing, opening, words + 1)] * both_ways
    for first, second, base in pairs:
        for left in range(words + 1):  # state: words that may still come between
            state = base + left + 1
            steps[state, second] = (0, weight)
            rest[state] = state - 1 if left else 0
        for state in (0, *range(1, words + 2), *range(words + 2, 2 * words + 3)):
            steps.setdefault((state, first), (base + words + 1, 0.0))
    return Transducer(steps, rest)


#: An insult counts by its learnt weight; these say how its surroundings change that.
GRAMMAR = (
    within("target", "insult", 4, 1.0, both_ways=True),
    within("negation", "insult", 2, -2.0),
    within("report", "insult", 6, -1.0),
    within("intent", "threat", 2, 2.0),
    within("threat", "target", 2, 2.0),
    within("negation", "threat", 2, -4.0),
)


def compose(machines: Iterable[Transducer]) -> Callable[[tuple[int, ...], str], tuple[tuple[int, ...], float]]:
    """One machine that runs all of them side by side; its transitions are made when first needed."""
    machines = tuple(machines)
    known: dict[tuple[tuple[int, ...], str], tuple[tuple[int, ...], float]] = {}

    def step(state: tuple[int, ...], symbol: str) -> tuple[tuple[int, ...], float]:
        if (state, symbol) not in known:
            moves = [m.step(s, symbol) for m, s in zip(machines, state or (0,) * len(machines))]
            known[state, symbol] = tuple(s for s, _ in moves), sum(w for _, w in moves)
        return known[state, symbol]

    return step


@dataclass
class ToxicityModel:
    """``terms``: weights of whole words (``idiot``) and stems (``idio*``); ``scale``: logistic weights of a text's marks."""

    terms: dict[str, float]
    scale: np.ndarray

    def __getstate__(self) -> dict:
        return {"terms": self.terms, "scale": self.scale}

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        finder = ahocorasick.Automaton()
        for term in [*self.terms, *THREATS]:
            finder.add_word(term.rstrip("*"), len(term.rstrip("*")))
        finder.make_automaton()
        return finder

    @cached_property
    def classes(self) -> dict[str, str]:
        return {w: name for name, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS), ("threat", THREATS), ("intent", INTENTS)) for w in words}

    @cached_property
    def grammar(self):
        return compose(GRAMMAR)

    def weight(self, word: str) -> float:
        return max((self.terms.get(t, 0.0) for t in (word, *(word[:n] + "*" for n in STEMS if n <= len(word)))), default=0.0)

    def clause_weight(self, clause: str) -> float:
        state, total, insults = (), 0.0, 0.0
        for word in _WORD.findall(clause):
            weight = self.weight(word)
            state, change = self.grammar(state, "insult" if weight else self.classes.get(word, "other"))
            insults += weight
            total += max(weight + change, 0.0) if weight else change
        return max(total, 0.0)

    def marks(self, text: str) -> tuple[float, float, float]:
        """Of the matched clauses: the greatest weight, all weights together, and these for each hundred words."""
        text = text.lower()
        weights, done = [], 0
        for last, size in self.finder.iter(text):
            start = last + 1 - size
            if start < done or start and text[start - 1].isalnum():
                continue
            begin = max(text.rfind(mark, done, start) for mark in ".!?;\n") + 1
            end = _END.search(text, last)
            begin, done = max(begin, done), end.start() if end else len(text)
            weights.append(self.clause_weight(text[begin:done]))
        total = sum(weights)
        return max(weights, default=0.0), float(np.log1p(total)), float(np.log1p(100 * total / (1 + text.count(" "))))

    def scores(self, texts: list[str]) -> np.ndarray:
        marks = np.array([self.marks(t) for t in texts]).reshape(-1, 3)
        return 1 / (1 + np.exp(-(marks @ self.scale[:3] + self.scale[3])))


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label hold a word or a word with a certain beginning."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for part in T.pieces(batches, "text"):
        for text, label in zip(part["text"].to_pylist(), part["label"].to_pylist()):
            words = set(_WORD.findall(text.lower()))
            counts[label].update(words | {w[:n] + "*" for w in words for n in STEMS if n <= len(w)})
    for label, found in counts.items():
        yield pa.RecordBatch.from_pydict({"term": pa.array(found.keys(), pa.string()), "label": pa.array([label] * len(found), pa.int32()), "n": pa.array(found.values(), pa.int64())})


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS, terms: int = TERMS) -> ToxicityModel:
    """Learn insulting terms and the scale of the score from at most ``per_class`` texts of each class.

    At most ``terms`` terms are kept, the most telling first.  Without labelled
    texts of both classes no term is known and every score is 0.5.
    """
    sample = labelled_texts(docs, labels, label, per_class)
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, np.zeros(4))
    by_term = sample.repartition(8, "id").select("text", "label").mapInArrow(_beginnings, "term string, label int, n bigint").groupBy("term").agg(
        F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"), F.sum(F.when(F.col("label") == 0, F.col("n")).otherwise(0)).alias("clean")
    )
    ratio = F.log((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.log((F.col("clean") + 0.5) / (sizes[0] + 1))
    telling = by_term.withColumn("weight", ratio).where(F.col("weight") > 2.5).withColumn("gain", F.col("toxic") * F.col("weight"))
    found = telling.where(F.col("toxic") >= max(4, 0.003 * sizes[1])).orderBy(F.desc("gain"), "term").limit(terms).collect()
    model = ToxicityModel({r.term: float(r.weight) for r in found}, np.zeros(4))

    marked = sample.select("text", "label").mapInArrow(_marks_of(model), "a double, b double, c double, label int").orderBy("a", "b", "c", "label").collect()
    rows = np.array([tuple(r) for r in marked])
    model.scale = _logistic(rows[:, :3], rows[:, 3])
    return model


def _marks_of(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.pieces(batches, "text"):
            marks = np.array([model.marks(t) for t in part["text"].to_pylist()]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in marks.T.copy()), part["label"]], ["a", "b", "c", "label"])

    return run


def _logistic(marks: np.ndarray, labels: np.ndarray, rounds: int = 30, shrink: float = 0.05) -> np.ndarray:
    """Newton steps for a logistic regression with a slight pull of the slopes towards zero, both classes weighted alike."""
    x = np.hstack([marks, np.ones((len(marks), 1))])
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    scale, pull = np.zeros(x.shape[1]), np.diag([shrink] * 3 + [1e-6]) * len(x) / 100
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ scale, -30, 30)))
        slope = x.T @ (weight * (labels - p)) - pull @ scale
        scale = scale + np.linalg.solve((x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + pull, slope)
    return scale


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic (a column of that name is replaced); null texts count as empty."""
    own = docs.drop("score")
    schema = own.withColumn("score", F.lit(0.5)).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in T.pieces(batches, text_column):
            scores = model.scores([t or "" for t in part[text_column].to_pylist()])
            yield pa.RecordBatch.from_arrays([*(part[c] for c in names[:-1]), pa.array(scores)], names)

    return own.mapInArrow(run, schema)


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(fold("doc_id", 3) != 1)
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).select("doc_id", "score")
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
