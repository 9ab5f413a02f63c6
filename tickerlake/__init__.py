"""tickerlake: Spark-native market price and volume time series.

Batch and streaming jobs that turn saved chart payloads, quote pages, live
quote packets and landed snapshot files into typed tables, compute trailing
means, deviations and Bollinger bands for every asset at once, load new
snapshots incrementally, and serve range and overlay reads of named series.

Every job is a DataFrame plan: Spark SQL built-ins for the work, Structured
Streaming for the live paths, and Pandas only for per-key streaming state.
"""

__version__ = "0.1.0"
