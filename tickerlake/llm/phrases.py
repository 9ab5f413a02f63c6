"""Phrases whose words stand together more often than apart, counted as stripes.

A stripe belongs to a prefix and counts the words that follow it; stripes of the
same prefix are merged entry by entry. The empty prefix counts single words, and
the stripes of frequent phrases of one length count those of the next. An entry is
therefore at once an extension of its prefix, the total of the phrase it ends, and
a bound on how often that phrase stands alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.columns import slices
from tickerlake.llm.staging import stage
from tickerlake.session import shuffle_partitions

#: Ends a piece of text: a byte that no UTF-8 text holds.
BREAK = b"\xff"
_LETTERS = bytes(range(65, 91))
_BYTES = bytes.maketrans(_LETTERS + b"\t.,;:!?\n\x0b\x0c\r", _LETTERS.lower() + b" " + BREAK * 10)
#: Bytes of text counted at a time.
BLOCK = 8 << 20
#: Occurrences from which a prefix's stripe is cut into STRIPS by its next words, so that no task merges it alone.
WIDE, STRIPS = 1_000_000, 1024
#: Bits of a filter for each phrase in it, and its largest size: 32 MB. A full filter lets rare phrases through to be counted.
BITS, LARGEST = 32, 1 << 28
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash of a phrase from that of its prefix and of its last word."""
    value = (before ^ words) * _ODD
    return value ^ (value >> np.uint64(29))


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(crc32, words), np.uint64, len(words))


class Filter:
    """A bitmap of phrase hashes; it may take a few absent phrases for present ones, never the reverse."""

    def __init__(self, phrases: DataFrame, count: int):
        """Mark ``phrases`` (columns ``lang`` and ``phrase``), all of as many words."""
        self.bits = min(LARGEST, 1 << max(6, (BITS * count).bit_length()))

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                langs, phrases = (c.cast(pa.binary()).to_pylist() for c in batch.columns)
                words = _hashes(b" ".join(phrases).split(b" ")).reshape(len(phrases), -1)
                value = _hashes(langs)
                for column in words.T:
                    value = _mixed(value, column)
                at = value % np.uint64(self.bits)
                mask = np.left_shift(np.uint64(1), at & np.uint64(63)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(mask)], ["at", "mask"])

        marks = phrases.select("lang", "phrase").mapInArrow(mark, "at long, mask long").groupBy("at").agg(F.bit_or("mask").alias("mask")).toArrow()
        self.words = np.zeros(self.bits // 64, np.uint64)
        self.words[np.asarray(marks["at"])] = np.asarray(marks["mask"]).view(np.uint64)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes % np.uint64(self.bits)
        return (self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def _stripes(lang: str, texts: list[bytes], size: int, filters: tuple[Filter, Filter] | None) -> pa.RecordBatch | None:
    """Stripes of all phrases of ``size`` words in some texts whose two shorter parts pass the filter."""
    tokens = BREAK.join(texts).translate(_BYTES).replace(BREAK, b" \xff ").split()
    coded = pa.array([*tokens, BREAK], pa.binary()).dictionary_encode()
    words, codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    spelled = words.to_pylist()
    hashes, stop = _hashes(spelled), spelled.index(BREAK)

    whole = codes != stop
    first = np.flatnonzero(whole)
    value = np.full(len(codes), crc32(lang.encode()), np.uint64)
    if size > 1:
        for step in range(size - 1):
            if step:
                first = first[whole[first + step]]
            value[first] = _mixed(value[first], hashes[codes[first + step]])
        known = np.zeros(len(codes) + 1, bool)
        known[first] = filters[0].holds(value[first])
        first = first[known[first] & known[first + 1]]
    if not len(first):
        return None

    # number the distinct prefixes, then the distinct phrases, by their words themselves
    prefix, firsts = np.zeros(len(first), np.int64), first[:1]
    for step in range(size - 1):
        _, at, prefix = np.unique(prefix * len(words) + codes[first + step], return_index=True, return_inverse=True)
        firsts = first[at]
    phrase, at, counts = np.unique(prefix * len(words) + codes[first + size - 1], return_index=True, return_counts=True)
    prefix, following = np.divmod(phrase, len(words))
    wide = filters[1].holds(value[firsts]) if size > 1 else np.ones(1, bool)
    strip = np.where(wide[prefix], hashes[following] % np.uint64(STRIPS), 0).astype(np.int64)
    order = np.lexsort((strip, prefix))
    prefix, strip, following, counts = prefix[order], strip[order], following[order], counts[order]
    starts = np.flatnonzero(np.diff(prefix * STRIPS + strip, prepend=-1))
    ends = pa.array(np.append(starts, len(prefix)), pa.int32())

    parts = [words.take(pa.array(codes[firsts[prefix[starts]] + step])) for step in range(size - 1)]
    spelling = pc.binary_join_element_wise(*parts, b" ") if parts else pa.array([b""] * len(starts), pa.binary())
    columns = [
        pa.array([lang] * len(starts)), spelling.cast(pa.string()), pa.array(strip[starts], pa.int32()),
        pa.ListArray.from_arrays(ends, words.take(pa.array(following)).cast(pa.string())), pa.ListArray.from_arrays(ends, pa.array(counts, pa.int64())),
    ]
    return pa.RecordBatch.from_arrays(columns, ["lang", "prefix", "strip", "next", "n"])


def _count(docs: DataFrame, size: int, filters: tuple[Filter, Filter] | None, least: int) -> DataFrame:
    """Phrases of ``size`` words that occur ``least`` times; for single words also their number, as an entry without a word."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, BLOCK):
                for lang in part.column(0).unique().to_pylist():
                    texts = part.column(1).filter(pc.equal(part.column(0), lang)).cast(pa.binary()).to_pylist()
                    made = _stripes(lang, texts, size, shared.value)
                    if made is None:
                        continue
                    yield made
                    if size == 1:
                        total = {"lang": lang, "prefix": "", "strip": 0, "next": [None], "n": [pc.sum(made["n"].flatten()).as_py()]}
                        yield pa.RecordBatch.from_pylist([total], made.schema)

    stripes = docs.mapInArrow(apply, "lang string, prefix string, strip int, next array<string>, n array<long>")
    # the entries of a stripe meet in one task, where they are added up without another shuffle
    stripes = stripes.repartition(shuffle_partitions(docs.sparkSession), "lang", "prefix", "strip")
    entries = stripes.select("lang", "prefix", "strip", F.explode(F.arrays_zip("next", "n")).alias("entry"))
    merged = entries.groupBy("lang", "prefix", "strip", F.col("entry.next").alias("next")).agg(F.sum("entry.n").alias("n"))
    spelling = F.when(F.col("prefix") == "", F.col("next")).otherwise(F.concat_ws(" ", "prefix", "next"))
    return merged.where((F.col("n") >= least) | F.col("next").isNull()).select("lang", spelling.alias("phrase"), F.lit(size).alias("size"), "n")


def _words(start: Column | int, length: Column | int) -> Column:
    """Some consecutive words of column ``phrase``."""
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def _scored(phrases: DataFrame) -> DataFrame:
    """The weakest cut of every phrase of two or more words: its parts' counts ``l`` and ``r`` and the score."""
    cuts = phrases.where("size > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    first, rest = _words(1, F.col("cut")), _words(F.col("cut") + 1, F.col("size") - F.col("cut"))
    sides = cuts.select("lang", "phrase", "n", "cut", F.posexplode(F.array(first, rest)).alias("side", "part"))
    totals = phrases.select("lang", F.col("phrase").alias("part"), F.col("n").alias("total"))
    count = lambda side: F.max(F.when(F.col("side") == side, F.col("total")))
    both = sides.join(totals, ["lang", "part"]).groupBy("lang", "phrase", "n", "cut").agg(count(0).alias("l"), count(1).alias("r"))
    both = both.withColumn("score", F.expr("cast(n as decimal(20, 0)) * 2000000 div (l + r)"))
    weakest = F.min_by(F.struct("l", "r", "score"), F.struct("score", "cut")).alias("weakest")
    return both.groupBy("lang", "phrase", "n").agg(weakest).select("lang", "phrase", "n", "weakest.*")


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words in each language, by how firmly their words stand together.

    Text is lower-cased (A-Z), and phrases do not cross ``.,;:!?`` or line ends. The
    score is 2,000,000 times a phrase's count over the summed counts of its two
    parts, cut where that is lowest, and rounded down. A phrase counts from
    ``least`` occurrences, unless a longer one holds it in four of five or more.
    Returns ``lang`` (``und`` for null), ``rank``, ``phrase``, its count ``a``, the
    parts' counts ``l`` and ``r``, the language's words ``n`` and ``score``. Null and
    empty texts hold no words; repeated rows count each time; no rows give no phrases.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    level = stage(_count(rows, 1, None, least), "phrases")
    words = level.where("phrase is null").select("lang", F.col("n").alias("words"))
    level = phrases = level.where("phrase is not null")
    for size in range(2, longest + 1):
        wide = level.where(F.col("n") >= WIDE)
        filters = Filter(level, level.count()), Filter(wide, wide.count())
        level = stage(_count(rows, size, filters, least), "phrases")
        phrases = phrases.union(level)

    # a phrase in any longer one is in one that is a single word longer, which occurs at least as often
    longer = phrases.where("size > 2")
    held = longer.select("lang", "n", F.explode(F.array(_words(1, F.col("size") - 1), _words(2, F.col("size") - 1))).alias("phrase"))
    held = held.groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    free = _scored(phrases).join(held, ["lang", "phrase"], "left").where("most is null or most * 5 < n * 4")

    order = [F.desc("score"), F.desc("n"), F.asc("phrase")]
    strip = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = free.withColumn("rank", F.row_number().over(Window.partitionBy("lang", strip).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(words, "lang").select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("words").alias("n"), "score")
