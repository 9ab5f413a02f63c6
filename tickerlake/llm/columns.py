"""Arrow helpers: add computed columns to a table in bounded slices of its batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

#: Bytes of one slice handed to a row function, so that its working memory does not follow the batch size.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``limit`` bytes; one longer row stands alone."""
    rows = max(1, batch.num_rows * limit // max(limit, batch.nbytes))
    for start in range(0, batch.num_rows, rows):
        part = batch.slice(start, rows)
        if rows > 1 and part.nbytes > 4 * limit:
            yield from slices(part, limit)
        else:
            yield part


def texts_of(column: pa.Array) -> list[str]:
    """The column's strings; null counts as the empty text."""
    return [t or "" for t in column.to_pylist()]


def bound_batches(spark: SparkSession) -> None:
    """Have Spark fill Arrow batches by size, unless the session names a limit: ten thousand long texts are too much at once."""
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, str(SLICE_BYTES))


#: What this worker process keeps between tasks, by the module whose tasks use it.
_kept: dict[str, tuple[str, object]] = {}


def keep(module: str, source: str, make: Callable[[str], object]) -> object:
    """``make(source)``, which the worker keeps for the next tasks of ``module`` with the same source."""
    if module not in _kept or _kept[module][0] != source:
        _kept[module] = source, make(source)
    return _kept[module][1]


def free_others(module: str) -> None:
    """Free what the worker keeps for other modules: the first task of a new stage needs the memory itself."""
    for other in _kept.keys() - {module}:
        del _kept[other]
    pa.default_memory_pool().release_unused()


def add_columns(
    df: DataFrame,
    source: str,
    fields: list[StructField],
    prepare: Callable[[], Callable[[pa.Array], list[pa.Array]]],
) -> DataFrame:
    """Append ``fields`` computed from column ``source``; columns of the same names are replaced.

    ``prepare`` runs once per task and returns the function that turns a slice
    of the source column into one array for each field.
    """
    bound_batches(df.sparkSession)
    source = next(f.name for f in df.schema.fields if f.name.lower() == source.lower())
    new = {f.name.lower() for f in fields}
    kept = [f for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in kept]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_others(prepare.__module__)
        compute = prepare()
        for batch in batches:
            for part in slices(batch):
                made = compute(part.column(source))
                yield pa.RecordBatch.from_arrays(
                    [part.column(n) for n in names] + made, names + [f.name for f in fields]
                )

    return df.mapInArrow(apply, StructType(kept + fields))
