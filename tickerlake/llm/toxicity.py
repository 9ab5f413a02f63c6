"""Toxicity scores from a learned lexicon, misspellings included, and the context of each hit.

The lexicon is a trie of the words that mark labelled toxic texts. A Levenshtein
automaton of each text word is walked through that trie, so one wrong, missing or
extra letter does not hide a term. A hit inside quotation marks, or after a word
that reports speech, counts apart from one that abuses.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tickerlake.llm.columns import add_columns, slices, texts_of

#: Labelled texts (as expected) to learn from, terms in the lexicon, and toxic texts that must hold a term.
LABELLED, TERMS, SUPPORT = 20_000, 3_000, 4
#: Letters from which a term may be misspelled, and words looked at before a hit.
FUZZY, WINDOW = 5, 4
CACHED = 500_000

_words = re.compile(r"\w+").findall
#: Words at odd places, what stands before each at even ones.
_cut = re.compile(r"(\w+)").split
#: Words that report what somebody else said.
_REPORTS = frozenset("said says say called calls quote quoted word words term wrote means dit sagte dijo".split())
_QUOTES = "\"“”„«»‘’'"


class Trie:
    """A lexicon that a word's edit-distance automaton can be walked through.

    One edit leaves the first or the second half of a term as it is. So the terms
    are stored forwards and backwards, and edits are only tried below the half
    that a word shares with them.
    """

    def __init__(self, terms: dict[str, float]):
        self.terms = terms
        self.forwards: dict = {}
        self.backwards: dict = {}
        for term in terms:
            if len(term) >= FUZZY:
                for node, letters in ((self.forwards, term), (self.backwards, term[::-1])):
                    for letter in letters:
                        node = node.setdefault(letter, {})
                    node[""] = term

    def nearest(self, word: str) -> tuple[str, float, bool] | None:
        """The term equal to ``word`` or, for longer words, within one edit: term, weight and whether it is exact."""
        if word in self.terms:
            return word, self.terms[word], True
        size = len(word)
        if size < FUZZY:
            return None
        close = [*self._one_edit(self.forwards, word, (size - 1) // 2), *self._one_edit(self.backwards, word[::-1], size // 2)]
        if not close:
            return None
        weight, term = max((self.terms[t], t) for t in close)
        return term, weight, False

    def _one_edit(self, node: dict, word: str, fixed: int) -> Iterator[str]:
        """Terms one edit away from ``word`` whose first ``fixed`` letters are the same."""
        for letter in word[:fixed]:
            node = node.get(letter)
            if node is None:
                return
        for at in range(fixed, len(word) + 1):
            edited = [(node, at + 1)]  # the word has a letter too many
            for letter, below in node.items():
                if letter:
                    edited += (below, at), (below, at + 1)  # it lacks this one, or has another in its place
            for below, rest in edited:
                if rest <= len(word):
                    for letter in word[rest:]:
                        below = below.get(letter)
                        if below is None:
                            break
                    else:
                        if "" in below:
                            yield below[""]
            node = node.get(word[at : at + 1] or None)
            if node is None:
                return


@dataclass
class ToxicityModel:
    """Lexicon and the weights of :meth:`measure`'s figures, the constant first."""

    terms: dict[str, float]
    weights: np.ndarray
    #: Words looked up so far, and the terms found for some of them.
    known: set[str] = field(default_factory=set, repr=False)
    hits: dict[str, tuple[str, float, bool]] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        self.trie = Trie(self.terms)

    def _look_up(self, words: set[str]) -> set[str]:
        """Those of ``words`` that hit a term."""
        new = words - self.known
        if len(self.known) + len(new) > CACHED:
            self.known.clear()
            self.hits.clear()
            new = words
        self.known |= new
        for word in new:
            if len(word) <= 64 and (hit := self.trie.nearest(word)):
                self.hits[word] = hit
        return self.hits.keys() & words

    def measure(self, text: str) -> list[float]:
        """Weight of exact hits, of misspelled ones and of quoted ones, and hits in a hundred words."""
        parts = _cut(text.lower())
        words = parts[1::2]
        found = self._look_up(set(words))
        figures = [0.0] * 4
        if not found:
            return figures
        for i in [i for i, word in enumerate(words) if word in found]:
            _, weight, exact = self.hits[words[i]]
            mark = parts[2 * i][-1:]
            quoted = mark and mark in _QUOTES or _REPORTS.intersection(words[max(0, i - WINDOW) : i])
            figures[2 if quoted else 0 if exact else 1] += weight
            figures[3] += 100 / len(words)
        return [log(1 + f) for f in figures]

    def score(self, figures: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + figures @ self.weights[1:], -30, 30)))


def _fit(figures: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, with a small penalty."""
    x = np.column_stack([np.ones(len(figures)), figures])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.1 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
    return weights


def train(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Learn lexicon and weights from about LABELLED of the rows; a null label or text is left out."""
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic")).where("text is not null and toxic is not null")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for part in slices(batch):
                for t, label in zip(texts_of(part.column("text")), part.column("toxic").to_pylist(), strict=True):
                    counts[label > 0].update({w for w in _words(t.lower()) if 2 < len(w) <= 64} | {""})
        words = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)], ["word", "clean", "toxic"])

    sums = rows.mapInArrow(tally, "word string, clean long, toxic long").groupBy("word").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    totals, words = sums.where("word = ''").first(), []
    if totals and totals.toxic and totals.clean:
        odds = F.log((F.col("toxic") + 0.1) / totals.toxic) - F.log((F.col("clean") + 0.1) / totals.clean)
        words = sums.where(f"word != '' and toxic >= {SUPPORT}").select("word", odds.alias("odds")).where("odds > 3").orderBy(F.desc("odds"), "word").limit(TERMS).collect()
    model = ToxicityModel({r.word: r.odds for r in words}, np.array([-3.0, 1, 1, 0.3, 0.3]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield pa.RecordBatch.from_arrays([pa.array([model.measure(t) for t in texts_of(part.column("text"))], pa.list_(pa.float64())), part.column("toxic")], ["figures", "toxic"])

    if words:
        seen = rows.mapInArrow(measure, "figures array<double>, toxic int").toArrow()
        figures = np.asarray(seen["figures"].combine_chunks().flatten()).reshape(-1, 4)
        model.weights = _fit(figures, (np.asarray(seen["toxic"]) > 0).astype(float))
    return model


def training_rows(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Texts joined with a sample of about LABELLED of their labels, which bounds what is broadcast."""
    count = labels.count()
    chosen = labels.sample(min(1.0, LABELLED / count), seed=9) if count > LABELLED else labels
    return docs.join(F.broadcast(chosen), doc_id)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1) for every whole text; null and empty texts get the score of a text without hits.

    Repeated rows score alike, and a column already named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.terms, model.weights))

    def prepare():
        known = ToxicityModel(*shared.value)
        return lambda column: [pa.array(known.score(np.array([known.measure(t) for t in texts_of(column)]).reshape(-1, 4)))]

    return add_columns(docs, text, [StructField("score", DoubleType())], prepare)
