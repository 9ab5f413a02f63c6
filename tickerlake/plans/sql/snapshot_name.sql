-- Price and volume snapshot file names of each matched fetch.
SELECT DISTINCT c.asset_id, c.snapshot_ts,
  'price_90_days_' || a.symbol || '_' || strftime(c.snapshot_ts, '%Y-%m-%d_%H-%M') || '.parquet' AS price_file,
  'volume_90_days_' || a.symbol || '_' || strftime(c.snapshot_ts, '%Y-%m-%d_%H-%M') || '.parquet' AS volume_file
FROM chart_payloads c JOIN assets a ON a.asset_id = c.asset_id
