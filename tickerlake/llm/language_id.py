"""Language identification by unigram pieces, summed over every segmentation.

Each language has its own probabilities for the pieces of one public vocabulary.
A forward pass over a word adds up all ways to cut it into pieces, so the score
does not hang on one chosen segmentation. Words are independent, which lets a
slice of texts score its distinct words once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from tickerlake.llm.columns import add_columns, slices, texts_of

#: Mark before a word in the vocabulary's pieces.
START = "▁"
#: Longest piece used; longer runs of letters are cut into words of at most LONGEST_WORD letters.
LONGEST_PIECE, LONGEST_WORD = 10, 40
#: Labelled texts (as expected) that one language is learned from, and rounds of learning.
TEXTS_PER_LANGUAGE, ROUNDS = 300, 3
#: Distinct words scored at a time.
WORDS = 10_000
#: Probability of a letter that no piece covers, and least one of a piece: a longest word then stays above zero.
UNKNOWN = LEAST = 1e-7
_ODD = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _hash(columns: list[np.ndarray]) -> np.ndarray:
    value = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        value = (value + column + np.uint64(1)) * _ODD
        value ^= value >> np.uint64(31)
    return value


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass
class Pieces:
    """The vocabulary as a sorted table of hashes; the last row stands for an unknown letter."""

    hashes: np.ndarray
    size: int

    @classmethod
    def read(cls, path: str) -> Pieces:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
        pieces = [p for p in pieces if 0 < len(p) <= LONGEST_PIECE and (p.removeprefix(START).isalpha() or p == START)]
        hashes = np.unique(np.concatenate([_hash([c[None] for c in _codes(p).astype(np.uint64)]) for p in pieces]))
        return cls(hashes, len(hashes) + 2)

    def find(self, words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """For each end and start of a piece: the number of words that reach the end, and their piece numbers.

        ``words`` holds one word in each row, longest first. An absent piece has number -1, whose probability is zero.
        """
        for start in range(words.shape[1]):
            value = np.zeros(len(words), np.uint64)
            for end in range(start + 1, min(words.shape[1], start + LONGEST_PIECE) + 1):
                reach = int(np.searchsorted(-lengths, -end, "right"))
                if not reach:
                    break
                value = (value[:reach] + words[:reach, end - 1] + np.uint64(1)) * _ODD
                value ^= value >> np.uint64(31)
                at = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
                yield start, end, reach, np.where(self.hashes[at] == value, at, self.size - 2 if end == start + 1 else -1)


def _distinct_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of lower-cased texts as rows of codes, longest first; their lengths; each word's row and text."""
    codes = _codes("\n".join(["", *(t.lower() for t in texts), ""]))
    letters = _letters()[codes]
    edges = np.flatnonzero(np.diff(letters)) + 1
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts > LONGEST_WORD
    if long.any():
        cuts = np.concatenate([np.arange(a + LONGEST_WORD, b, LONGEST_WORD) for a, b in zip(starts[long], ends[long], strict=True)])
        starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    limits = np.cumsum([1, *(len(t.lower()) + 1 for t in texts)])
    owner = np.searchsorted(limits, starts, "right") - 1
    lengths = ends - starts
    value = np.zeros(len(starts), np.uint64)
    for i in range(int(lengths.max(initial=0))):
        on = lengths > i
        value[on] = (value[on] + codes[starts[on] + i] + np.uint64(1)) * _ODD
        value[on] ^= value[on] >> np.uint64(31)
    _, first, row = np.unique(value, return_index=True, return_inverse=True)
    order = np.argsort(-lengths[first], kind="stable")
    first, place = first[order], np.argsort(order)
    grid = np.zeros((len(first), int(lengths.max(initial=0)) + 1), np.uint64)
    grid[:, 0] = ord(START)
    for i in range(grid.shape[1] - 1):
        on = int(np.searchsorted(-lengths[first], -i, "left"))
        grid[:on, i + 1] = codes[starts[first[:on]] + i]
    return grid, lengths[first] + 1, place[row], owner


@dataclass
class LanguageModel:
    """Piece probabilities, a column for each language; the rows follow :class:`Pieces`."""

    languages: list[str]
    chances: np.ndarray
    pieces: Pieces

    def word_chances(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of every word in every language, over all segmentations."""
        forward = np.zeros((words.shape[1] + 1, len(words), len(self.languages)))
        forward[0] = 1
        for start, end, reach, piece in self.pieces.find(words, lengths):
            forward[end, :reach] += forward[start, :reach] * self.chances[piece]
        return forward[lengths, np.arange(len(words))]

    def scores(self, texts: list[str]) -> np.ndarray:
        """Share of each language for every text; a row without letters is all zero."""
        words, lengths, row, owner = _distinct_words(texts)
        if not len(words):
            return np.zeros((len(texts), len(self.languages)))
        blocks = range(0, len(words), WORDS)  # each as wide as its first and longest word
        chances = [self.word_chances(words[i : i + WORDS, : lengths[i]], lengths[i : i + WORDS]) for i in blocks]
        logs = np.log(np.concatenate(chances))[row]
        total = np.stack([np.bincount(owner, logs[:, i], len(texts)) for i in range(logs.shape[1])], 1)
        shares = np.exp(total - total.max(1, keepdims=True))
        shares /= shares.sum(1, keepdims=True)
        shares[np.bincount(owner, minlength=len(texts)) == 0] = 0
        return shares


def _learn(words: list[str], counts: np.ndarray, pieces: Pieces) -> np.ndarray:
    """Piece probabilities of one language by expectation maximisation over all segmentations."""
    order = sorted(range(len(words)), key=lambda i: -len(words[i]))
    lengths = np.array([len(words[i]) + 1 for i in order])
    grid = np.zeros((len(words), lengths[0]), np.uint64)
    for row, i in enumerate(order):
        grid[row, : lengths[row]] = _codes(START + words[i])
    found = list(pieces.find(grid, lengths))
    weight, rows = counts[order].astype(float), np.arange(len(words))
    chance = np.full(pieces.size, 1 / pieces.size)
    for _ in range(ROUNDS):
        chance[-2:] = UNKNOWN, 0
        forward, backward = np.zeros((2, grid.shape[1] + 1, len(words)))
        forward[0] = 1
        for start, end, reach, piece in found:
            forward[end, :reach] += forward[start, :reach] * chance[piece]
        total = forward[lengths, rows]
        backward[lengths, rows] = weight / total
        expected = np.zeros(pieces.size)
        for start, end, reach, piece in sorted(found, key=lambda f: (-f[0], f[1])):
            after = backward[end, :reach] * chance[piece]
            expected += np.bincount(piece % pieces.size, after * forward[start, :reach], pieces.size)
            backward[start, :reach] += after
        chance = np.maximum(expected / expected.sum(), LEAST)
    chance[-2:] = UNKNOWN, 0
    return chance


def train(labelled: DataFrame, vocabulary: str, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn each language of column ``lang`` from a sample of about TEXTS_PER_LANGUAGE whole texts.

    Rows with a null language or text are left out; a rare language keeps all its texts.
    ``vocabulary`` is a public SentencePiece model, of which only the pieces are used.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    known = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    sample = rows.sampleBy("lang", {k: min(1.0, TEXTS_PER_LANGUAGE / n) for k, n in known.items()}, seed=5) if known else rows

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for part in slices(batch):
                texts, langs = texts_of(part.column("text")), part.column("lang").to_pylist()
                words, lengths, row, owner = _distinct_words(texts)
                spelled = [w[1:n].astype(np.uint32).tobytes().decode("utf-32-le") for w, n in zip(words, lengths.tolist(), strict=True)]
                counts.update((langs[o], spelled[r]) for o, r in zip(owner.tolist(), row.tolist(), strict=True))
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()), pa.array([k[1] for k in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["lang", "word", "n"])

    words = sample.mapInArrow(tally, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).orderBy("lang", "word").toPandas()
    pieces = Pieces.read(vocabulary)
    groups = [(k, g) for k, g in words.groupby("lang", sort=True)]
    chances = [_learn(g["word"].tolist(), g["n"].to_numpy(), pieces) for _, g in groups]
    return LanguageModel([k for k, _ in groups], np.stack(chances, 1) if chances else np.zeros((pieces.size, 0)), pieces)


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Append ``lang_pred`` and ``score`` (0 to 1) for every whole text.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    if no language was learned. Equal scores go to the first language by name.
    Columns already named ``lang_pred`` or ``score`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def prepare():
        names = np.array([*shared.value.languages, "und"], object)

        def compute(column: pa.Array) -> list[pa.Array]:
            shares = np.pad(shared.value.scores(texts_of(column)), ((0, 0), (0, 1))) if len(names) > 1 else np.zeros((len(column), 1))
            best = np.where(shares.any(1), shares.argmax(1), len(names) - 1)
            return [pa.array(names[best], pa.string()), pa.array(shares.max(1))]

        return compute

    return add_columns(docs, text, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], prepare)
