"""Near-duplicate embeddings through an inverted multi-index.

Each half of the vectors has a codebook of its own; together they form a grid of
cells. A vector is stored in its nearest cell and looks for partners in the
cells around it, nearest first, as far as a partner at the similarity limit may
lie. Candidates are then compared in full. Vectors of each length have an index
of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.links import components, group_minimum
from tickerlake.llm.staging import stage

#: Vectors of one length that fit the codebooks and the search distance; all others are only indexed.
SAMPLE = 10_000
#: Vectors aimed at for a cell, most centroids of a half, and rows of one comparison block.
CELL, CENTROIDS, BLOCK = 40, 256, 1_000


class MultiIndex:
    """Two codebooks and the distance to search, fitted to unit vectors."""

    def __init__(self, sample: np.ndarray, centroids: int, threshold: float, recall: float):
        random = np.random.default_rng(11)
        self.half = sample.shape[1] // 2
        self.books = [self._codebook(part, min(centroids, len(sample)), random) for part in self._halves(sample)]
        # partners at exactly the threshold are the hardest to find
        away = random.normal(size=sample.shape)
        away -= (away * sample).sum(1, keepdims=True) * sample
        away /= np.linalg.norm(away, axis=1, keepdims=True) + 1e-300
        near, far = self.distances(sample), self.distances(threshold * sample + sqrt(1 - threshold**2) * away)
        rows = np.arange(len(sample))
        extra = sum(d[rows, f.argmin(1)] - d.min(1) for d, f in zip(near, far, strict=True))
        self.slack = float(np.quantile(extra, recall)) + 1e-9

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, : self.half], vectors[:, self.half :]

    @staticmethod
    def _codebook(part: np.ndarray, size: int, random: np.random.Generator) -> np.ndarray:
        book = part[random.choice(len(part), size, replace=False)]
        for _ in range(10):
            nearest = ((book**2).sum(1) - 2 * part @ book.T).argmin(1)
            counts = np.bincount(nearest, minlength=size)
            sums = np.zeros_like(book)
            np.add.at(sums, nearest, part)
            book = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], book)
        return book

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distances of each half to its centroids."""
        return [(p**2).sum(1, keepdims=True) - 2 * p @ b.T + (b**2).sum(1) for p, b in zip(self._halves(vectors), self.books, strict=True)]

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each vector's own cell, and the cells to search: the multi-sequence in order of distance, up to the slack."""
        first, second = self.distances(vectors)
        width = second.shape[1]
        own = first.argmin(1) * width + second.argmin(1)
        searched = []
        order_a, order_b = first.argsort(1), second.argsort(1)
        for a, b, i, j in zip(first, second, order_a, order_b, strict=True):
            limit = a[i[0]] + b[j[0]] + self.slack
            steps = np.searchsorted(b[j], limit - a[i[: np.searchsorted(a[i], limit - b[j[0]], "right")]], "right")
            searched.append(np.concatenate([c * width + j[:n] for c, n in zip(i, steps, strict=False)]))
        return own, searched

    def searches(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Whether each vector (row) searches each cell (column)."""
        first, second = self.distances(vectors)
        limit = (first.min(1) + second.min(1) + self.slack)[:, None]
        width = second.shape[1]
        return first[:, cells // width] + second[:, cells % width] <= limit


def _units(column: pa.Array) -> np.ndarray:
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _index(vectors: DataFrame, size: int, count: int, labels: int, threshold: float, recall: float) -> MultiIndex:
    """The index of all vectors of length ``size``; a few of them share one cell, for which nothing is sampled."""
    centroids = min(CENTROIDS, ceil(sqrt(count / labels / CELL)))
    units = np.eye(1, size)
    if centroids > 1:
        same = vectors.where(F.col("size") == size).select("embedding")
        sample = same.sample(min(1.0, SAMPLE / count), seed=3).limit(2 * SAMPLE).toArrow().combine_chunks()
        if sample.num_rows:
            units = _units(sample["embedding"].combine_chunks())
    return MultiIndex(units, centroids, threshold, recall)


def _place(vectors: DataFrame, indexes) -> DataFrame:
    """One row for every cell that a vector searches, and one for the cell that stores it."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = (batch.filter(pc.equal(batch.column("size"), size)) for size in batch.column("size").unique())
            for part in (same.slice(start, 500) for same in parts for start in range(0, same.num_rows, 500)):
                own, searched = indexes.value[part.column("size")[0].as_py()].cells(_units(part.column("embedding")))
                counts = [len(s) for s in searched]
                rows = np.concatenate([np.arange(len(own)), np.repeat(np.arange(len(own)), counts)])
                out = part.take(pa.array(rows))
                cell = np.concatenate([own, *searched])
                stored = np.arange(len(rows)) < len(own)
                yield pa.RecordBatch.from_arrays([*out.columns, pa.array(cell, pa.int64()), pa.array(own[rows], pa.int64()), pa.array(stored)], [*out.schema.names, "cell", "own", "stored"])

    return vectors.mapInArrow(apply, "row long, label string, size int, embedding array<double>, cell long, own long, stored boolean")


def _compare(indexes, threshold: float):
    """Count links between the stored and the searching vectors of one block and join linked ones."""

    def apply(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        index = indexes.value[block["size"][0].as_py()]
        stored = np.asarray(block["stored"])
        rows, own = np.asarray(block["row"]), np.asarray(block["own"])
        units = _units(block["embedding"].combine_chunks())
        a, b = np.flatnonzero(~stored), np.flatnonzero(stored)
        linked = (units[a] @ units[b].T >= threshold) & (rows[a][:, None] != rows[b])
        i, j = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        a, b, linked = a[i], b[j], linked[np.ix_(i, j)]
        # a stored vector that searches its partner's cell counts the link there
        counts = np.concatenate([linked.sum(1), (linked & ~index.searches(units[b], own[a]).T).sum(0)]) if len(a) else np.empty(0, np.int64)
        ids = np.concatenate([rows[a], rows[b]])
        left, right = rows[a].copy(), rows[b].copy()
        while len(a):
            low = np.minimum(left, np.where(linked, right, np.iinfo(np.int64).max).min(1))
            high = np.minimum(right, np.where(linked, low[:, None], np.iinfo(np.int64).max).min(0))
            if (low == left).all() and (high == right).all():
                break
            left, right = low, high
        return pa.table({"row": pa.array(ids, pa.int64()), "n": pa.array(counts, pa.int64()), "joined": pa.array(np.concatenate([left, right]), pa.int64())})

    return apply


def near_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label", threshold: float = 0.93, recall: float = 0.99
) -> DataFrame:
    """Link vectors of the same label and length whose cosine is at least ``threshold``.

    Returns, for every row, the id, ``n_links`` (other rows linked directly) and
    ``component_id`` (smallest id reachable). A null label, a null, empty or zero
    vector and one with null or non-finite parts link with nothing. ``recall`` is
    the share of partners at the very threshold that one search finds; links found
    from either end count for both. Large cells are compared in blocks, so
    a group of copies is never held, or written out as pairs, as a whole.
    """
    spark = vectors.sparkSession
    known = stage(
        vectors.select(F.monotonically_increasing_id().alias("row"), F.col(vec_id).alias("id"), F.col(label).cast("string").alias("label"), F.col(embedding).cast("array<double>").alias("embedding")), "vectors"
    )
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)) & F.exists("embedding", lambda x: x != 0)
    valid = known.where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    valid = valid.select("row", "label", F.size("embedding").alias("size"), "embedding")
    sizes = valid.groupBy("size", "label").count().groupBy("size").agg(F.sum("count").alias("vectors"), F.count("*").alias("labels")).collect()
    result = known.select("row", "id")
    if not sizes:
        return result.select(F.col("id").alias(vec_id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    indexes = spark.sparkContext.broadcast({s.size: _index(valid, s.size, s.vectors, s.labels, threshold, recall) for s in sizes})

    placed = stage(_place(valid, indexes), "cells")
    blocks = placed.groupBy("label", "size", "cell").agg(
        F.ceil(F.count_if("stored") / BLOCK).alias("stored_blocks"), F.ceil(F.count_if(~F.col("stored")) / BLOCK).alias("search_blocks")
    ).where("stored_blocks > 0 and search_blocks > 0")
    part = lambda n: F.pmod(F.xxhash64("row"), F.col(n))
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    spread = placed.join(blocks, ["label", "size", "cell"])
    spread = spread.withColumn("a", F.explode(F.when(F.col("stored"), F.array(part("stored_blocks"))).otherwise(every("stored_blocks"))))
    spread = spread.withColumn("b", F.explode(F.when(F.col("stored"), every("search_blocks")).otherwise(F.array(part("search_blocks")))))
    compared = spread.groupBy("label", "size", "cell", "a", "b").applyInArrow(_compare(indexes, threshold), "row long, n long, joined long")
    links = stage(compared.groupBy("row", "joined").agg(F.sum("n").alias("n")), "vector-links")

    groups = group_minimum(components(links, "row", "joined"), known.select(F.col("row").alias("node"), F.col("id").alias("component_id")), "component_id")
    counted = links.groupBy("row").agg(F.sum("n").alias("n_links"))
    return (
        result.join(counted, "row", "left").join(groups.withColumnRenamed("node", "row"), "row", "left")
        .select(F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    )
