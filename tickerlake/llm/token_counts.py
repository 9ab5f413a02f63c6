"""Token counts of whole texts through a two-tier lookup on the map side.

Counting needs only the number of tokens of each pre-token. A small table of
frequent pre-tokens is made once and broadcast; whatever it lacks is encoded by
the tokenizer in the worker and kept in that worker's cache. No pre-token is
ever shuffled with its document.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tickerlake.llm.byte_bpe import shared_file
from tickerlake.llm.columns import add_columns, slices, texts_of

#: Pre-tokens in the broadcast table and the longest one it takes: at most about 5 MB.
FREQUENT, LONGEST = 50_000, 32
#: Rows (as expected) whose pre-tokens choose the table. Only speed depends on them.
SAMPLED_ROWS = 2_000
#: Pre-tokens that one worker keeps; much longer ones than the table's are encoded anew.
CACHED = 400_000


class WordCounter:
    """Counts tokens as a lower-casing word BPE tokenizer file defines them."""

    def __init__(self, path: str, frequent: dict[str, int] | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}")).findall
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.tokenizer = Tokenizer.from_file(path)
        self.frequent = frequent or {}
        self.cache: dict[str, int] = {}

    def words(self, text: str) -> tuple[list[str], int]:
        """Pre-tokens of a text, and the special tokens written out in it."""
        parts = self.special.split(text)
        words: list[str] = []
        for part in parts:
            # a capital sigma becomes the plain small one wherever it stands
            words += self.pieces(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return words, len(parts) - 1

    def lengths(self, words: list[str]) -> list[int]:
        """Tokens of each single pre-token, by the tokenizer itself."""
        return [len(e.ids) for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def count(self, texts: list[str]) -> list[int]:
        cut = [self.words(t) for t in texts]
        frequent, cache = self.frequent, self.cache
        missing = list({w for words, _ in cut for w in words if w not in frequent and w not in cache})
        if len(cache) + len(missing) > CACHED:
            cache.clear()
            missing = list({w for words, _ in cut for w in words if w not in frequent})
        for start in range(0, len(missing), 10_000):
            block = missing[start : start + 10_000]
            cache.update(zip(block, self.lengths(block), strict=True))
        counts = [
            special + sum(frequent[w] if w in frequent else cache[w] for w in words) for words, special in cut
        ]
        for word in missing:
            if len(word) > 4 * LONGEST:
                del cache[word]
        return counts


def frequent_lengths(docs: DataFrame, path: str, text: str) -> dict[str, int]:
    """Token counts of the most frequent pre-tokens of a row sample; the table's size is fixed."""
    name = shared_file(docs, path)
    rows = docs.count()
    if not rows:
        return {}

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, seen = WordCounter(SparkFiles.get(name)), Counter()
        for batch in batches:
            for part in slices(batch):
                for t in texts_of(part.column(0)):
                    seen.update(w for w in counter.words(t)[0] if len(w) <= LONGEST)
        top = seen.most_common(FREQUENT)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    top = (
        docs.select(text).sample(min(1.0, SAMPLED_ROWS / rows), seed=7).mapInArrow(tally, "word string, n long")
        .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(FREQUENT)
    )
    words = [r.word for r in top.collect()]
    return dict(zip(words, WordCounter(path).lengths(words), strict=True)) if words else {}


def count_tokens(docs: DataFrame, path: str, text: str = "text", output: str = "n_tokens") -> DataFrame:
    """Append the number of tokens of every whole text under the tokenizer file at ``path``.

    Begin and end tokens are not added; special tokens written out in a text
    count as one each. A null or empty text has none, repeated rows count
    alike, and a column already named ``output`` is replaced.
    """
    name = shared_file(docs, path)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_lengths(docs, path, text))

    def prepare():
        counter = WordCounter(SparkFiles.get(name), frequent.value)
        return lambda column: [pa.array(counter.count(texts_of(column)), pa.int64())]

    return add_columns(docs, text, [StructField(output, LongType())], prepare)
