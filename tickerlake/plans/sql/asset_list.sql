-- The asset list exactly as stored.
SELECT asset_id, symbol, name FROM assets
