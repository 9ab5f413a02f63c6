"""What workers keep between tasks, and how much they get at once."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from tickerlake.llm import columns


def test_a_task_of_another_module_frees_what_was_kept():
    made = []
    make = lambda source: made.append(1) or object()
    first = columns.keep("a", "x", make)
    columns.free_others("a")
    assert columns.keep("a", "x", make) is first and len(made) == 1
    assert columns.keep("a", "y", make) is not first and len(made) == 2
    first = columns.keep("a", "x", make)
    columns.free_others("b")
    assert columns.keep("a", "x", make) is not first
    columns.free_others("")


def test_long_texts_come_in_small_batches(spark):
    def prepare():
        return lambda column: [pa.array([len(t) for t in columns.texts_of(column)], pa.int64())]

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": pa.array([batch.nbytes], pa.int64())})

    texts = spark.range(0, 200, 1, 1).select("id", F.repeat(F.lit("x"), 100_000).alias("text"))
    counted = columns.add_columns(texts, "text", [StructField("n", LongType())], prepare)
    assert counted.agg(F.sum("n")).first()[0] == 20_000_000
    assert max(r.bytes for r in counted.mapInArrow(sizes, "bytes long").collect()) < 2 * columns.SLICE_BYTES
