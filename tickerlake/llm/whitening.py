"""Whitening of vectors by incremental eigendecomposition.

Each task adds its vectors one by one to the eigenvectors of their scatter: every
centred vector is a rank-one change, whose new eigenvalues are the roots of a
secular equation. Directions that a change does not touch are deflated, that is
left alone. Spectra of different tasks are joined the same way, one eigenvector at
a time. A last pass over all vectors refines the result: the eigenvectors of the
exact covariance within the basis found (Rayleigh-Ritz).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from tickerlake.llm.columns import add_columns
from tickerlake.llm.staging import stage
from tickerlake.session import shuffle_partitions

EPS = np.finfo(float).eps
#: Spectra that one task joins at a time.
JOINED = 16
#: Whole units that a component of the vectors is cut into.
SCALE = 256


def secular_gaps(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Distances ``pole - root`` (a row for each pole) to the roots of ``1 + sum(weights / (poles - x)) = 0``.

    ``poles`` ascend strictly and ``weights`` are positive, so one root follows each
    pole. Each is sought from its nearest pole, which keeps small distances exact.
    """
    size, total = len(poles), weights.sum()
    if size == 1:
        return np.array([[-total]])
    width = np.append(np.diff(poles), total)
    middle = 1 + (weights[:, None] / (poles[:, None] - poles - width / 2)).sum(0)
    late = middle < 0
    late[-1] = False
    origin = poles + np.where(late, width, 0)
    places = poles[:, None] - np.where(late, np.append(poles[1:], 0), poles)
    low = np.where(late, -width / 2, 0.0)
    high = np.where(late, 0.0, np.where(middle < 0, width, width / 2))
    before = np.arange(size)[:, None] <= np.arange(size)
    left, right = poles - origin, np.append(poles[1:], poles[-1] + 2 * total) - origin
    root = (low + high) / 2
    for _ in range(80):
        gaps = places - root
        terms = weights[:, None] / gaps
        slopes = terms / gaps
        value = 1 + terms.sum(0)
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        # a curve with the two neighbouring poles and the slopes of either side, whose root is next
        near, far, rise = left - root, right - root, slopes.sum(0)
        rise_left = np.where(before, slopes, 0).sum(0)
        c = value - near * rise_left - far * (rise - rise_left)
        a = (near + far) * value - near * far * rise
        b = near * far * value
        spread = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(a > 0, 2 * b / (a + spread), (a - spread) / (2 * c))
        moved = root + step
        moved = np.where((moved >= low) & (moved <= high), moved, (low + high) / 2)
        # the number of right digits doubles with each step
        done = (np.abs(moved - root) <= 1e-8 * np.abs(root)).all()
        root = moved
        if done:
            break
    return places - root


@dataclass
class Spectrum:
    """Count, mean and scatter of vectors; the scatter as ascending eigenvalues and their eigenvectors in columns."""

    size: int
    count: float = 0
    mean: np.ndarray = field(default=None)
    values: np.ndarray = field(default=None)
    basis: np.ndarray = field(default=None)

    def __post_init__(self):
        if self.mean is None:
            self.mean, self.values, self.basis = np.zeros(self.size), np.zeros(self.size), np.eye(self.size)

    def change(self, vector: np.ndarray) -> None:
        """Add ``vector vector'`` to the scatter."""
        part = vector @ self.basis
        limit = 8 * EPS * max(self.values[-1], part @ part)
        for i in np.flatnonzero(np.diff(self.values) <= limit):
            if not part[i]:
                continue
            # equal eigenvalues: turn their plane until only the later direction is touched
            length = np.hypot(part[i], part[i + 1])
            c, s = part[i + 1] / length, part[i] / length
            first, second = self.basis[:, i].copy(), self.basis[:, i + 1].copy()
            self.basis[:, i], self.basis[:, i + 1] = c * first - s * second, s * first + c * second
            part[i], part[i + 1] = 0, length
        touched = np.flatnonzero(part * part > limit * EPS)
        if not len(touched):
            return
        poles, part = self.values[touched], part[touched]
        gaps = secular_gaps(poles, part * part)
        # the weights for which these roots are exact, so that the new vectors stay orthogonal
        apart = poles[:, None] - poles
        np.fill_diagonal(apart, 1)
        exact = np.sqrt(np.abs(np.prod(gaps / np.where(apart == 0, EPS, apart), 1)))
        turned = np.copysign(exact, part)[:, None] / gaps
        self.basis[:, touched] = self.basis[:, touched] @ (turned / np.linalg.norm(turned, axis=0))
        self.values[touched] = poles - np.diag(gaps)
        order = np.argsort(self.values, kind="stable")
        self.values, self.basis = self.values[order], self.basis[:, order]

    def add(self, vector: np.ndarray) -> None:
        """Take in one more vector."""
        apart = vector - self.mean
        self.count += 1
        self.mean = self.mean + apart / self.count
        if self.count > 1:
            self.change(apart * np.sqrt((self.count - 1) / self.count))

    def join(self, other: Spectrum) -> Spectrum:
        """Take in all vectors of another spectrum."""
        if not self.count:
            return other
        apart, total = other.mean - self.mean, self.count + other.count
        for value, vector in zip(other.values, other.basis.T, strict=True):
            if value > 0:
                self.change(vector * np.sqrt(value))
        self.change(apart * np.sqrt(self.count * other.count / total))
        self.mean = self.mean + apart * (other.count / total)
        self.count = total
        return self


@dataclass
class Whitening:
    """How vectors of one length are whitened; ``axes`` has a column for each component, largest variance first.

    A component without variance has an axis of NaN.
    """

    count: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Sum of ``(count * x - sums)**2`` of every row, exactly; None beyond 64 bits."""
        largest = self.count * int(max(abs(int(rows.max())), abs(int(rows.min())))) + max(map(abs, self.sums))
        exact = np.int64 if rows.shape[1] * largest**2 < 2**63 else object
        found = ((rows.astype(exact) * self.count - self.sums.astype(exact)) ** 2).sum(1).tolist()
        return [d if d < 2**63 else None for d in found]


def _distinct(vectors: DataFrame) -> DataFrame:
    """Each vector once, dealt over all tasks: the work on a vector is long for its few bytes."""
    return stage(vectors.distinct().repartition(shuffle_partitions(vectors.sparkSession)), "distinct-vectors")


def _total(vectors: DataFrame, take: Callable[[object, np.ndarray], object], join: Callable[[object, object], object]) -> dict[int, object]:
    """One state for each vector length: ``take`` adds a task's rows to it (None at first), ``join`` merges two.

    The states of all tasks are merged by fewer and fewer tasks; only the last ones come to the Spark driver.
    """
    schema = "task int, size int, state binary"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[int, object] = {}
        for batch in batches:
            column = batch.column(0)
            lengths = np.asarray(column.value_lengths())
            for size in np.unique(lengths).tolist():
                rows = column.filter(pa.array(lengths == size)).flatten().to_numpy().reshape(-1, size)
                states[size] = take(states.get(size), rows)
        task = [TaskContext.get().partitionId()] * len(states)
        yield pa.RecordBatch.from_arrays([pa.array(task, pa.int32()), pa.array(states, pa.int32()), pa.array(map(pickle.dumps, states.values()), pa.binary())], ["task", "size", "state"])

    def merge(group: pa.Table) -> pa.Table:
        states = map(pickle.loads, group.sort_by("task")["state"].to_pylist())
        return group.slice(0, 1).set_column(2, "state", pa.array([pickle.dumps(reduce(join, states))], pa.binary()))

    states, tasks = vectors.mapInArrow(scan, schema), shuffle_partitions(vectors.sparkSession)
    while tasks:
        states = states.withColumn("task", F.col("task") % tasks).groupBy("task", "size").applyInArrow(merge, schema)
        tasks = ceil(tasks / JOINED) if tasks > 1 else 0
    return {r.size: pickle.loads(r.state) for r in states.collect()}


def _spectra(vectors: DataFrame) -> dict[int, tuple[np.ndarray, Spectrum]]:
    """Exact sums and approximate spectrum of the vectors of each length."""

    def take(state, rows):
        sums, spectrum = state or (0, Spectrum(rows.shape[1]))
        for row in rows.astype(float):
            spectrum.add(row)
        return sums + rows.astype(object).sum(0), spectrum

    return _total(vectors, take, lambda a, b: (a[0] + b[0], a[1].join(b[1])))


def _covariances(vectors: DataFrame, means: dict[int, np.ndarray], axes: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """Products of the centred vectors along ``axes``, summed over all vectors of each length."""

    def take(state, rows):
        along = (rows - means[rows.shape[1]]) @ axes[rows.shape[1]]
        return (0 if state is None else state) + along.T @ along

    return _total(vectors, take, lambda a, b: a + b)


def fit(vectors: DataFrame, components: int) -> dict[int, Whitening]:
    """The whitening of each vector length, from a table whose only column holds arrays of whole numbers, read three times."""
    spectra = _spectra(vectors)
    counts = {size: round(spectrum.count) for size, (_, spectrum) in spectra.items()}
    means = {size: np.array([s / counts[size] for s in sums]) for size, (sums, _) in spectra.items()}
    bases = {size: np.linalg.qr(spectrum.basis)[0] for size, (_, spectrum) in spectra.items()}
    axes, explained = {}, {}
    for size, products in _covariances(vectors, means, bases).items():
        values, turned = np.linalg.eigh(products / counts[size])
        total, values = values.sum(), values[::-1][:components]
        varied = values > size * EPS * total
        axes[size] = bases[size] @ turned[:, ::-1][:, :components] / np.sqrt(np.where(varied, values, np.nan))
        explained[size] = np.where(varied, values, 0) / (total or 1)
    errors = {}
    for size, products in _covariances(vectors, means, axes).items():
        apart = np.abs(products / counts[size] - np.eye(len(products)))
        errors[size] = float(np.nanmax(apart, initial=0))
    return {size: Whitening(counts[size], sums, axes[size], explained[size], errors[size]) for size, (sums, _) in spectra.items()}


def whiten(vectors: DataFrame, embedding: str = "embedding", components: int = 4) -> DataFrame:
    """Append each vector's coordinates along the directions of largest variance, scaled to variance one.

    Vectors count in whole 256ths, rounded down, and each distinct one counts once
    for the fit; vectors of different lengths are fitted apart. Rows whose vector is
    null, empty or holds a null or non-finite part are left out. New columns, which
    replace any of the same name: ``whitened`` and ``explained`` (an entry for each
    component, at most the vector's length; null and 0 for one without variance),
    ``n`` (distinct vectors), ``deviation`` (sum over the parts of (n x - their
    sum)^2, null beyond 64 bits) and ``identity_error`` (how far the whitened
    vectors' covariance is from the identity). What reaches the Spark driver has the
    size of one covariance matrix for each length.
    """
    units = max(vectors.columns, key=len) + "_"  # longer than any name in use
    finite = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & (F.size(embedding) > 0)
    whole = F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE))
    valid = vectors.where(finite).withColumn(units, whole)
    models = vectors.sparkSession.sparkContext.broadcast(fit(_distinct(valid.select(units)), components))

    def compute(column: pa.Array) -> list[pa.Array]:
        lengths = np.asarray(column.value_lengths())
        made: list[tuple] = [()] * len(column)
        for size in np.unique(lengths).tolist():
            places, model = np.flatnonzero(lengths == size), models.value[size]
            rows = column.take(pa.array(places)).flatten().to_numpy().reshape(-1, size)
            along = (rows - np.array([s / model.count for s in model.sums])) @ model.axes
            coordinates = [[None if x != x else x for x in row] for row in along.tolist()]
            for place, row, deviation in zip(places.tolist(), coordinates, model.deviations(rows), strict=True):
                made[place] = row, model.explained.tolist(), model.count, deviation, model.identity_error
        return [pa.array(c, t) for c, t in zip(zip(*made, strict=True), [pa.list_(pa.float64())] * 2 + [pa.int64()] * 2 + [pa.float64()], strict=True)]

    types = {"whitened": ArrayType(DoubleType()), "explained": ArrayType(DoubleType()), "n": LongType(), "deviation": LongType(), "identity_error": DoubleType()}
    return add_columns(valid, units, [StructField(n, t) for n, t in types.items()], lambda: compute).drop(units)
