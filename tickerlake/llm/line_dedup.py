"""Removal of passages that documents share, found by a rolling hash over whole lines.

From every line the hash covers the fewest following, and the fewest preceding,
lines that hold PASSAGE words. Any shared passage of that size is made up of such
windows, however short its lines and whatever stands around it, so no part of it
is missed. Of every window found more than once, all copies but the first are cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickerlake.llm.columns import free_others, slices, texts_of
from tickerlake.llm.staging import stage

#: Fewest words that make a passage.
PASSAGE = 40
#: Bits that address the sieve of repeated windows (2 MB).
SIEVE_BITS = 24
WINDOW = "window binary, at int, size int"
_MASK = (1 << 64) - 1
#: What a line's hash is multiplied by, for each number of lines after it in a window.
_POWERS = [pow(0x9E3779B97F4A7C15, n, 1 << 64) for n in range(PASSAGE + 1)]


def worded(lines: list[str]) -> list[tuple[int, int]]:
    """Number and word count of each line that has a word; only these lines are compared."""
    return [(i, n) for i, line in enumerate(lines) if (n := len(line.split()))]


def windows(lines: list[str], counts: list[int]) -> Iterator[tuple[int, int, int]]:
    """Rolling hash, first line and end line of every shortest run of PASSAGE words, seen from either end."""
    if sum(counts) < PASSAGE:
        return
    rolled, start, words, done = [0], 0, 0, -1
    for end, (line, count) in enumerate(zip(lines, counts, strict=True), 1):
        rolled.append((rolled[-1] * _POWERS[1] + xxhash.xxh64_intdigest(line)) & _MASK)
        words += count
        while words - counts[start] >= PASSAGE:
            words -= counts[start]
            start += 1
        if words >= PASSAGE:
            for low in range(min(done + 1, start), start + 1):
                yield (rolled[end] - rolled[low] * _POWERS[end - low]) & _MASK, low, end
            done = start


def _windows_of(text: str) -> tuple[list[str], Iterator[tuple[int, int, int]]]:
    lines = text.split("\n")
    found = worded(lines)
    lines = [lines[i] for i, _ in found]
    return lines, windows(lines, [n for _, n in found])


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    free_others(__name__)
    for batch in batches:
        for part in slices(batch):
            found = [w[0] for t in texts_of(part.column("text")) for w in _windows_of(t)[1]]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(found, np.uint64).view(np.int64))], ["window"])


def _sieve(docs: DataFrame) -> np.ndarray:
    """A bit for the leading part of every repeated window's hash: of fixed size, whatever the number of windows."""
    repeated = docs.select("text").mapInArrow(_hashes, "window long").groupBy("window").count().where("count > 1")
    place = f"shiftrightunsigned(window, {64 - SIEVE_BITS})"
    words = repeated.groupBy(F.expr(f"{place} div 64").alias("word")).agg(F.expr(f"bit_or(shiftleft(1L, cast({place} % 64 as int)))").alias("bits"))
    sieve = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    for row in words.toLocalIterator():
        sieve[row.word] = row.bits
    return sieve.view(np.uint64)


def _candidates(docs: DataFrame) -> DataFrame:
    """The windows that the sieve lets through, with a cryptographic digest that stands for their text."""
    sieve = docs.sparkSession.sparkContext.broadcast(_sieve(docs))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = []
                for row, text in enumerate(texts_of(part.column("text"))):
                    lines, found = _windows_of(text)
                    for rolled, low, end in found:
                        place = rolled >> (64 - SIEVE_BITS)
                        if int(sieve.value[place >> 6]) >> (place & 63) & 1:
                            rows.append((row, blake2b("\n".join(lines[low:end]).encode(), digest_size=32).digest(), low, end - low))
                row, *values = list(zip(*rows, strict=True)) or [()] * 4
                kept = part.select(["id", "key"]).take(pa.array(row, pa.int64()))
                yield pa.RecordBatch.from_arrays([*kept.columns, *map(pa.array, values, [pa.binary(), pa.int32(), pa.int32()])], ["id", "key", "window", "at", "size"])

    return docs.mapInArrow(apply, StructType([docs.schema["id"], docs.schema["key"], *StructType.fromDDL(WINDOW).fields]))


def _cut(text: str | None, found: list[dict] | None) -> tuple[str | None, int, int]:
    """Remove the found runs of lines, each line with the wordless ones before it."""
    if text is None or not found:
        return text, 0, 0
    lines = text.split("\n")
    known = worded(lines)
    gone = sorted({i for run in found for i in range(run["low"], run["high"])})
    kept, end, removed = [], 0, 0
    for i in gone:
        low, high = known[i - 1][0] + 1 if i else 0, known[i][0] + 1
        kept += lines[end:low]
        removed += high - low
        end = high
    return "\n".join(kept + lines[end:]), removed, sum(known[i][1] for i in gone)


def remove_shared_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut passages of whole lines that occur before, in this or another document, out of column ``text``.

    A passage is any run of lines with PASSAGE words or more; lines without a word
    are passed over. Appends ``lines_removed`` and ``words_removed``. The copy with
    the smallest id, or the first one inside that document, stays; so the first of
    several equal documents stays whole and the others end up empty. Rows that share
    both id and text are one document. Null texts stay null, and shorter repeated
    runs, such as headings, stay where they are. No rows give no rows, and columns
    already named as the appended ones are replaced.
    """
    key = F.xxhash64(F.col(doc_id), F.col(text))
    rows = docs.select(F.col(doc_id).alias("id"), key.alias("key"), F.col(text).alias("text")).where("text is not null")
    found = stage(_candidates(rows), "windows")
    place = F.struct("id", "key", "at")
    firsts = found.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # a copy that overlaps the first one leaves it whole
    free = F.when(F.col("first.key") == F.col("key"), F.greatest("at", F.col("first.at") + F.col("size"))).otherwise(F.col("at"))
    copies = found.join(firsts, "window").where(F.col("first") != place)
    runs = copies.select("key", F.struct(free.alias("low"), (F.col("at") + F.col("size")).alias("high")).alias("run"))
    found = runs.groupBy("key").agg(F.collect_set("run").alias("found"))

    fields = [f for f in docs.schema.fields if f.name.lower() not in ("lines_removed", "words_removed")]
    names = [f.name for f in fields]
    column = next(i for i, n in enumerate(names) if n.lower() == text.lower())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                columns = part.column("row").flatten()
                cut = [_cut(t, f) for t, f in zip(columns[column].to_pylist(), part.column("found").to_pylist(), strict=True)]
                texts, lines, words = list(zip(*cut, strict=True)) or [()] * 3
                columns[column] = pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(lines, pa.int64()), pa.array(words, pa.int64())], [*names, "lines_removed", "words_removed"])

    # the row stays in a struct of its own, so that its columns may have any name
    whole = docs.select(key.alias("key"), F.struct(*(F.col(f"`{n}`") for n in names)).alias("row"))
    joined = whole.join(found, "key", "left").select("row", "found")
    return joined.mapInArrow(apply, StructType([*fields, StructField("lines_removed", LongType()), StructField("words_removed", LongType())]))
