-- Asset rows whose symbol is exactly 'FTH'.
SELECT asset_id, name, symbol FROM assets WHERE symbol = 'FTH'
