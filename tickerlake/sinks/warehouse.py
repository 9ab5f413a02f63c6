"""The legacy loader's three tables: facts, known assets and the load ledger.

The tables are Parquet folders under one warehouse path. There is no
transaction across the three appends, so each step is made safe to repeat:
facts skip files already present in the fact table, assets skip pairs
already known, and the ledger is written last. A load that fails part-way
and is run again adds nothing twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.naming import dir_name
from tickerlake.plans.loads import incremental_facts, new_asset_pairs, pending, snapshot_files
from tickerlake.session import checkpoint_root

FACTS_SCHEMA = (
    "file_name string, symbol string, ts timestamp, currency string, price double, volume double, "
    "ma_5 double, ma_10 double, ma_30 double"
)
KNOWN_SCHEMA = "symbol string, name string"
LEDGER_SCHEMA = "file_name string, status string"
IMPORTED = "Imported"


@dataclass(frozen=True)
class Warehouse:
    """Locations of the loader's tables."""

    root: str

    @property
    def facts(self) -> str:
        return f"{self.root.rstrip('/')}/facts"

    @property
    def known_assets(self) -> str:
        return f"{self.root.rstrip('/')}/known_assets"

    @property
    def ledger(self) -> str:
        return f"{self.root.rstrip('/')}/load_ledger"


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def append_table(df: DataFrame, path: str, columns: list[str]) -> None:
    """Append rows, matching the target's columns by position."""
    df.select(*columns).write.mode("append").parquet(path)


def record_loads(files: DataFrame, ledger_path: str) -> None:
    """Append ``(file_name, 'Imported')`` for each file."""
    append_table(files.select("file_name", F.lit(IMPORTED).alias("status")), ledger_path, ["file_name", "status"])


def load_once(spark: SparkSession, snapshots: DataFrame, wh: Warehouse, seed_ledger: DataFrame | None = None,
              seed_known: DataFrame | None = None) -> dict[str, int]:
    """Load every landed snapshot not yet in the ledger; return the row counts appended.

    ``snapshots`` are the landed quote rows (``quote_snapshots`` shape).
    ``seed_ledger`` and ``seed_known`` are existing records kept outside the
    warehouse (for example a previous system's tables); both are read as
    already recorded.
    """
    checkpoint_root(spark)
    ledger = read_or_empty(spark, wh.ledger, LEDGER_SCHEMA)
    if seed_ledger is not None:
        ledger = ledger.unionByName(seed_ledger.select("file_name", "status"))
    known = read_or_empty(spark, wh.known_assets, KNOWN_SCHEMA)
    if seed_known is not None:
        known = known.unionByName(seed_known.select("symbol", "name"))
    todo = pending(snapshot_files(snapshots), ledger).select("file_name")
    todo = todo.checkpoint(eager=True)

    loaded_facts = read_or_empty(spark, wh.facts, FACTS_SCHEMA).select("file_name").distinct()
    facts = incremental_facts(snapshots, ledger).join(loaded_facts, "file_name", "left_anti")
    facts = facts.checkpoint(eager=True)
    append_table(facts, wh.facts, [c.split()[0] for c in FACTS_SCHEMA.split(", ")])

    rows = snapshots.select(dir_name("file_path").alias("file_name"), F.col("acronym").alias("symbol"), "name")
    seen = rows.join(todo, "file_name", "left_semi")
    assets = new_asset_pairs(seen, known).checkpoint(eager=True)
    append_table(assets, wh.known_assets, ["symbol", "name"])

    record_loads(todo, wh.ledger)
    return {"files": todo.count(), "facts": facts.count(), "assets": assets.count()}

