"""Asset list and series catalog: listing, checks, registration and deletion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.labels import METRICS, select_metrics, series_labels
from tickerlake.functions.naming import key_symbol, series_key
from tickerlake.sources.tables import read_table

# Symbol a registered catalog lookup asks for when none is given.
DEFAULT_LOOKUP_SYMBOL = "FTH"

# White space, no-break space included.
_WS = "[\\s\u00a0]"


def _assets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "assets")


def asset_list(spark: SparkSession, root: str) -> DataFrame:
    """The tracked assets for the dashboard's picker, exactly as stored."""
    return _assets(spark, root).select("asset_id", "symbol", "name")


def dimension_issues(assets: DataFrame, tickers: DataFrame) -> DataFrame:
    """Each asset row with the list of checks it fails.

    Checks, in order: ``null_name``, ``name_spaces`` (outer white space or
    two spaces in a row), ``symbol_spaces`` (outer white space), ``shared_symbol`` (another
    row has the same symbol), ``unmapped`` (no ticker maps to the symbol).
    """
    shared = assets.groupBy("symbol").agg((F.count(F.lit(1)) > 1).alias("_shared"))
    mapped = tickers.where(F.col("symbol").isNotNull()).select(F.col("symbol"), F.lit(True).alias("_mapped")).distinct()
    a = assets.join(shared, "symbol", "left").join(mapped, "symbol", "left")
    name, sym = F.col("name"), F.col("symbol")
    checks = F.array(
        F.when(name.isNull(), F.lit("null_name")),
        F.when(name.rlike(f"^{_WS}|{_WS}$") | name.contains("  "), F.lit("name_spaces")),
        F.when(F.regexp_replace(sym, f"^{_WS}+|{_WS}+$", "") != sym, F.lit("symbol_spaces")),
        F.when(F.coalesce(F.col("_shared"), F.lit(False)), F.lit("shared_symbol")),
        F.when(F.col("_mapped").isNull(), F.lit("unmapped")),
    )
    issues = F.filter(checks, lambda x: x.isNotNull())
    return a.select("asset_id", "name", "symbol", issues.alias("issues"))


def read_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The asset list under its declared schema, each row flagged with the assumptions it breaks."""
    return dimension_issues(_assets(spark, root), read_table(spark, root, "tickers"))


def lookup_asset(spark: SparkSession, root: str, symbol: str = DEFAULT_LOOKUP_SYMBOL) -> DataFrame:
    """Asset rows whose symbol equals ``symbol`` exactly (case and spaces count)."""
    return _assets(spark, root).where(F.col("symbol") == F.lit(symbol)).select("asset_id", "name", "symbol")


def series_grid_of(assets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every metric prefix paired with every listed symbol, and whether the key is registered.

    The ten prefixes are a literal array exploded per symbol, so no join
    builds the grid; registration is an equality join on the key.
    """
    prefixes = F.array(*[F.lit(m.prefix) for m in METRICS])
    symbols = assets.where(F.col("symbol").isNotNull()).select("symbol").distinct()
    grid = symbols.select(F.explode(prefixes).alias("prefix"), "symbol")
    grid = grid.withColumn("key", series_key(F.col("prefix"), F.col("symbol")))
    registered = catalog.select("key").distinct().withColumn("registered", F.lit(True))
    return grid.join(registered, "key", "left").select(
        "prefix", "symbol", "key", F.coalesce(F.col("registered"), F.lit(False)).alias("registered")
    )


def series_grid(spark: SparkSession, root: str) -> DataFrame:
    """All series the catalog should hold, flagged when registered."""
    return series_grid_of(_assets(spark, root), read_table(spark, root, "series_catalog"))


def known_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Symbols named in store keys, split into listed assets and never-registered ones."""
    writes = read_table(spark, root, "store_writes").where(F.col("key").isNotNull() & (F.instr("key", ":") > 0))
    per_symbol = writes.groupBy(key_symbol("key").alias("symbol")).agg(F.count(F.lit(1)).alias("writes"))
    listed = _assets(spark, root).where(F.col("symbol").isNotNull()).select("symbol").distinct().withColumn("known", F.lit(True))
    return per_symbol.join(listed, "symbol", "left").select(
        "symbol", F.coalesce(F.col("known"), F.lit(False)).alias("known"), "writes"
    )


def _check_symbol(assets: DataFrame, symbol: str | None) -> None:
    if symbol is not None and assets.where(F.col("symbol") == F.lit(symbol)).isEmpty():
        raise ValueError(f"unknown symbol {symbol!r}")


def selected_series(spark: SparkSession, assets: DataFrame, metric: str = "all", symbol: str | None = None) -> DataFrame:
    """Keys ``<prefix>:<symbol>`` of the selected metrics and listed symbols, with the asset name.

    A symbol listed on several rows takes the name of its last row in stored
    order. Unknown aliases or symbols raise ``ValueError``.
    """
    metrics = select_metrics(metric)
    _check_symbol(assets, symbol)
    a = assets.where(F.col("symbol").isNotNull())
    if symbol is not None:
        a = a.where(F.col("symbol") == F.lit(symbol))
    named = a.withColumn("_pos", F.monotonically_increasing_id()).groupBy("symbol").agg(
        F.max_by("name", "_pos").alias("name")
    )
    triples = F.array(
        *[
            F.struct(F.lit(m.alias).alias("alias"), F.lit(m.prefix).alias("prefix"), F.lit(m.description).alias("description"))
            for m in metrics
        ]
    )
    grid = named.select("symbol", "name", F.explode(triples).alias("_m"))
    return grid.select(
        series_key(F.col("_m.prefix"), F.col("symbol")).alias("key"),
        F.col("_m.alias").alias("metric"),
        "symbol",
        "name",
        F.col("_m.description").alias("description"),
    )


def new_series(spark: SparkSession, assets: DataFrame, catalog: DataFrame, metric: str = "all", symbol: str | None = None) -> DataFrame:
    """Selected series absent from the catalog, with their labels."""
    sel = selected_series(spark, assets, metric, symbol)
    fresh = sel.join(catalog.select("key"), "key", "left_anti")
    return fresh.select("key", "metric", "symbol", series_labels(F.col("description"), F.col("symbol"), F.col("name")).alias("labels"))


def create_series(spark: SparkSession, root: str, metric: str = "all", symbol: str | None = None) -> DataFrame:
    """Catalog rows to register for one or all metrics and one or all listed assets."""
    return new_series(spark, _assets(spark, root), read_table(spark, root, "series_catalog"), metric, symbol)


def remaining_catalog(spark: SparkSession, assets: DataFrame, catalog: DataFrame, metric: str = "all", symbol: str | None = None) -> DataFrame:
    """Catalog rows whose key is not selected for deletion."""
    sel = selected_series(spark, assets, metric, symbol).select("key")
    return catalog.join(sel, "key", "left_anti").select("key", "metric", "symbol", "labels")


def delete_series(spark: SparkSession, root: str, metric: str = "all", symbol: str | None = None) -> DataFrame:
    """The catalog after deleting one or all metrics of one or all listed assets."""
    return remaining_catalog(spark, _assets(spark, root), read_table(spark, root, "series_catalog"), metric, symbol)


def catalog_changes(spark: SparkSession, assets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each series that is due or registered, as ``kept`` (both), ``added`` or ``removed``."""
    due = selected_series(spark, assets).select("key", F.lit(True).alias("_due"))
    registered = catalog.select("key", F.lit(True).alias("_registered")).distinct()
    action = F.when(F.col("_due").isNull(), "removed").when(F.col("_registered").isNull(), "added").otherwise("kept")
    return due.join(registered, "key", "full").select("key", action.alias("action"))
