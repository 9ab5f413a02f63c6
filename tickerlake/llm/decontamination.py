"""Benchmark decontamination by winnowing.

Of every run of consecutive k-gram hashes the smallest is kept, on both sides.
Two texts that share a span as long as the window then share a kept hash, so a
join of the kept hashes finds every such span. The matches are extended word by
word to the span's true length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.llm.columns import free_others, slices
from tickerlake.llm.staging import stage

#: Word bytes stay (A-Z in lower case), all others become blanks.
_CLEAN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_random = np.random.default_rng(20)
_BYTE = _random.integers(1, 1 << 63, 256, np.uint64)
_STEP, _PLACE = 0x9E3779B97F4A7C15, _random.integers(1 << 62, 1 << 63, 64, np.uint64) | np.uint64(1)
#: Words in one k-gram, at most, and bits that address the sieve of test hashes (1 MB).
GRAM, SIEVE_BITS = 5, 23
GRAMS = "n_words long, grams array<struct<gram:long, at:int, before:array<string>, after:array<string>>>"


class Winnower:
    """Finds the words of many texts at once and picks their k-gram hashes."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def _powers(self, n: int) -> None:
        if n >= len(self.up):
            for name, base in (("up", _STEP), ("down", pow(_STEP, -1, 1 << 64))):
                steps = np.full(n + 1, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))

    def words(self, texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Cleaned bytes; start, end, text number and hash of every word."""
        clean = b" ".join([b"", *texts, b""]).translate(_CLEAN)
        self._powers(len(clean))
        data = np.frombuffer(clean, np.uint8)
        edges = np.flatnonzero(np.diff(data != 32)) + 1
        starts, ends = edges[::2], edges[1::2]
        total = np.cumsum(_BYTE[data] * self.up[: len(data)])
        hashes = (total[ends - 1] - total[starts - 1]) * self.down[starts]
        hashes ^= hashes >> np.uint64(29)
        firsts = np.cumsum([1, *(len(t) + 1 for t in texts)])
        return clean, starts, ends, np.searchsorted(firsts, starts, "right") - 1, hashes

    def pick(self, hashes: np.ndarray, owner: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the grams to keep, so that every shared run of ``span`` words shares one."""
        size = min(GRAM, span)
        n = len(hashes) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        grams = sum(hashes[i : i + n] * _PLACE[i] for i in range(size)) + _PLACE[10 + span]
        grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        whole = owner[:n] == owner[size - 1 :]
        width = span - size + 1
        padded = np.full(n + 2 * (width - 1), np.iinfo(np.uint64).max, np.uint64)
        padded[width - 1 : width - 1 + n] = np.where(whole, grams, padded[0])
        lowest = padded[: n + width - 1].copy()
        for i in range(1, width):
            np.minimum(lowest, padded[i : i + n + width - 1], out=lowest)
        kept = np.zeros(n, bool)
        for i in range(width):
            kept |= lowest[i : i + n] == grams
        at = np.flatnonzero(kept & whole)
        return at, grams[at]


def winnow(texts: DataFrame, spans: list[int] | None = None, sieve: np.ndarray | None = None, longest: int = 10) -> DataFrame:
    """Replace ``text`` by ``n_words`` and the kept ``grams`` with their neighbouring words.

    Test texts (no ``spans``) are winnowed for their own span, ``longest`` words or all
    they have; documents for every span in ``spans``, keeping hashes that the sieve knows.
    """
    known = texts.sparkSession.sparkContext.broadcast(sieve)
    names = [c for c in texts.columns if c != "text"]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_others(__name__)
        winnower = Winnower()
        for batch in batches:
            for part in slices(batch):
                rows = part.num_rows
                clean, starts, ends, owner, hashes = winnower.words([t or b"" for t in part.column("text").cast(pa.binary()).to_pylist()])
                counts = np.bincount(owner, minlength=rows)
                first = np.concatenate(([0], np.cumsum(counts)))
                grams: list[list] = [[] for _ in range(rows)]
                for span in spans or sorted({min(longest, c) for c in counts.tolist() if c}):
                    at, picked = winnower.pick(hashes, owner, span)
                    if known.value is not None:
                        place = picked >> np.uint64(64 - SIEVE_BITS)
                        at, picked = (x[(known.value[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1] for x in (at, picked))
                    size = min(GRAM, span)
                    for i, gram in zip(at.tolist(), picked.view(np.int64).tolist(), strict=True):
                        row = int(owner[i])
                        if spans or min(longest, counts[row]) == span:
                            low, high = max(first[row], i - span + size), min(first[row + 1], i + span)
                            near = [clean[a:b].decode() for a, b in zip(starts[low:high].tolist(), ends[low:high].tolist(), strict=True)]
                            grams[row].append({"gram": gram, "at": i - int(first[row]), "before": near[: i - low][::-1], "after": near[i - low :]})
                yield pa.RecordBatch.from_arrays([part.column(n) for n in names] + [pa.array(counts, pa.int64()), pa.array(grams, kind)], [*names, "n_words", "grams"])

    schema = StructType([f for f in texts.schema.fields if f.name != "text"] + StructType.fromDDL(GRAMS).fields)
    text = pa.list_(pa.string())
    kind = pa.list_(pa.struct([("gram", pa.int64()), ("at", pa.int32()), ("before", text), ("after", text)]))
    return texts.mapInArrow(apply, schema)


def _sieve(tests: DataFrame) -> np.ndarray:
    """One bit for each leading part of a test hash: of fixed size, whatever the number of tests."""
    place = F.shiftrightunsigned("gram", 64 - SIEVE_BITS)
    words = tests.select(F.shiftright(place, 6).alias("word"), F.expr(f"shiftleft(1L, cast((shiftrightunsigned(gram, {64 - SIEVE_BITS}) & 63) as int))").alias("bit"))
    sieve = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    for row in words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toLocalIterator():
        sieve[row.word] = row.bits
    return sieve.view(np.uint64)


def _common(a: str, b: str) -> Column:
    """Number of equal leading words of two lists."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False))
    return F.when(differs > 0, differs - 1).otherwise(F.size(a))


def contamination(docs: DataFrame, tests: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", window: int = 10) -> DataFrame:
    """Find the words of each document that repeat a test text.

    A window is ``window`` consecutive words of a test text, or all of a shorter
    one. Returns, for every row of ``docs``, its id, ``n_words``, ``n_hit`` (words
    inside an occurrence of a window) and ``items`` (ids of the test texts hit, as
    sorted strings). Null texts have no words; repeated test rows count once.
    """
    grams = winnow(tests.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).distinct(), longest=window)
    tests = stage(grams.select("item", F.least("n_words", F.lit(window)).alias("span"), F.inline("grams")), "test-grams")
    spans = sorted(r.span for r in tests.select("span").distinct().collect())
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = stage(winnow(rows, spans or [window], _sieve(tests)), "document-grams")
    other = tests.select("item", "span", "gram", F.col("before").alias("test_before"), F.col("after").alias("test_after"))
    matches = (
        found.select("row", F.inline("grams")).join(other, "gram")
        .withColumn("back", _common("before", "test_before")).withColumn("ahead", _common("after", "test_after"))
        .where("back + ahead >= span")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct((F.col("at") - F.col("back")).cast("long").alias("low"), (F.col("at") + F.col("ahead")).cast("long").alias("high")))).alias("hits"), F.array_sort(F.collect_set("item")).alias("items"))
    )
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda done, hit: F.struct((done.n + F.greatest(F.lit(0), hit.high - F.greatest(hit.low, done.end))).alias("n"), F.greatest(done.end, hit.high).alias("end")),
        lambda done: done.n,
    )
    return found.select("row", "id", "n_words").join(matches.select("row", covered.alias("n_hit"), "items"), "row", "left").select(
        F.col("id").alias(doc_id), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )
