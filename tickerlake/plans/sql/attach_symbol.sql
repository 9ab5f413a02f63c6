-- Distinct payload fetches labelled with the asset symbol and name.
SELECT DISTINCT c.asset_id, c.snapshot_ts, a.symbol, a.name
FROM chart_payloads c JOIN assets a ON a.asset_id = c.asset_id
