"""Near-duplicate documents by SimHash fingerprints, found through deletion-variant signatures.

Fingerprints that differ in at most ``bits`` bits are cut into so few segments
that one segment differs by at most a single bit. Every fingerprint is indexed
under each of its segments with one bit blanked out, so that such a pair meets
in an equality join, where the whole distance is checked.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tickerlake.llm.columns import add_columns, texts_of
from tickerlake.llm.links import components, group_minimum
from tickerlake.llm.staging import stage

_words = re.compile(rb"[^\x20\x09-\x0D]+").findall
#: The eight bits of every byte value, highest first.
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str, shingle: int) -> int:
    """Bits set in over half of the hashes of a text's word shingles, as a signed 64-bit number."""
    words = _words(text.encode().lower())  # bytes: only A-Z have a lower case
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[size - 1 :].tolist(), strict=True)], ">u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BITS for i in range(8)])
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """Append each whole text's fingerprint as a long; a text without words, or null, has zero."""

    def prepare():
        return lambda column: [pa.array([fingerprint(t, shingle) for t in texts_of(column)], pa.int64())]

    return add_columns(docs, text, [StructField(output, LongType())], prepare)


def _segments(bits: int) -> list[int]:
    """Masks that cut 64 bits into so few segments that of ``bits`` differing bits one holds at most one."""
    count = bits // 2 + 1
    edges = [64 * i // count for i in range(count + 1)]
    return [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]


def _long(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def near_pairs(prints: DataFrame, bits: int, fingerprint: str = "fingerprint") -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``bits`` bits, each once.

    A pair may meet under many signatures; it is taken only under the first
    segment that differs by at most one bit, blanked at that bit, or at its
    lowest bit if the segment is the same in both.
    """
    segments = _segments(bits)
    variants = F.array(*[
        F.struct(F.lit(i).alias("segment"), _long(mask & ~(1 << bit)).alias("mask"), _long(1 << bit).alias("blank"), F.lit(bit == low).alias("lowest"))
        for i, mask in enumerate(segments)
        for low in [(mask & -mask).bit_length() - 1]
        for bit in range(low, mask.bit_length())
    ])
    index = prints.select(F.col(fingerprint).alias("a")).distinct().select("a", F.inline(variants))
    index = index.select("a", "segment", "mask", "blank", "lowest", F.col("a").bitwiseAND(F.col("mask")).alias("rest"))
    other = index.select(F.col("a").alias("b"), "mask", "rest")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    once = F.col("lowest") | (differ.bitwiseAND(F.col("blank")) != 0)
    for i, mask in enumerate(segments[:-1]):
        once &= (F.col("segment") <= i) | (F.bit_count(differ.bitwiseAND(_long(mask))) > 1)
    # Spark's estimate of the index leaves out its many variants; as a broadcast they would fill the driver's memory
    met = index.join(other.hint("merge"), ["mask", "rest"])
    return met.where((F.col("a") < F.col("b")) & (F.bit_count(differ) <= bits) & once).select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked by distances of at most ``bits`` bits.

    Returns the id, ``fingerprint`` (long) and ``component_id``, the smallest
    id in the group, for every row of ``docs``, repeated rows included. Texts
    without words share the fingerprint zero and so form one group. Equal
    fingerprints are compared once, however many documents hold them.
    """
    prints = stage(fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), shingle).drop("text"), "simhash")
    owners = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    nodes = owners.select(F.col("fingerprint").alias("node"), F.col("first").alias("component_id"))
    joined = group_minimum(components(near_pairs(prints, bits)), nodes, "component_id").withColumnRenamed("node", "fingerprint")
    groups = owners.join(joined, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return prints.join(groups, "fingerprint").select(F.col("doc_id").alias(doc_id), "fingerprint", "component_id")
