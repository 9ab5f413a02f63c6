"""Readers of the landed Parquet tables (one ``<name>.parquet`` each under a root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerlake import schemas
from tickerlake.session import ensure_utc


class SchemaMismatch(ValueError):
    """A table does not carry the declared columns and types."""


def check_schema(df: DataFrame, expected: StructType, what: str) -> DataFrame:
    """Select the declared columns in order, failing on a missing column or type change."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name!r}")
        elif actual[f.name] != f.dataType:
            problems.append(f"column {f.name!r} is {actual[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df.select(*[f.name for f in expected.fields])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under its declared schema.

    The Parquet footer gives the file schema, which is checked against the
    declaration; the scan itself still prunes columns and pushes filters.
    """
    ensure_utc(spark)
    df = spark.read.parquet(table_path(root, name))
    return check_schema(df, schemas.TABLES[name], name)


def read_dimension(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a small dimension (asset list, ticker map) under a declared schema.

    CSV files are read with a header row and optional quotes; Parquet files
    are checked against the schema.
    """
    ensure_utc(spark)
    if fmt == "csv":
        return (
            spark.read.schema(schema)
            .option("header", True)
            .option("quote", '"')
            .option("mode", "FAILFAST")
            .csv(path)
        )
    return check_schema(spark.read.parquet(path), schema, path)


def conform_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns (``_1, _2`` to ``timestamp, price``; ``crypto_symbol`` to ``symbol``)."""
    return df.withColumnsRenamed(mapping)


def union_snapshots(frames: list[DataFrame]) -> DataFrame:
    """Stack snapshot frames by column name, duplicates kept (``UNION ALL``).

    When the frames are files, one multi-path read is cheaper; this is for
    frames that are already DataFrames.
    """
    if not frames:
        raise ValueError("no frames to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
