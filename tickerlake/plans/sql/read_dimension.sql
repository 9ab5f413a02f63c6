-- Each asset row with the checks it fails, in a fixed order.
WITH a AS (
  SELECT a.*,
    (SELECT count(*) FROM assets b WHERE b.symbol = a.symbol) > 1 AS shared,
    EXISTS (SELECT 1 FROM tickers t WHERE t.symbol = a.symbol) AS mapped
  FROM assets a
)
SELECT asset_id, name, symbol,
  list_filter([
    CASE WHEN name IS NULL THEN 'null_name' END,
    CASE WHEN regexp_matches(name, '^[\s\x{00A0}]|[\s\x{00A0}]$') OR contains(name, '  ') THEN 'name_spaces' END,
    CASE WHEN regexp_replace(symbol, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') <> symbol THEN 'symbol_spaces' END,
    CASE WHEN shared THEN 'shared_symbol' END,
    CASE WHEN NOT mapped THEN 'unmapped' END
  ], lambda x: x IS NOT NULL) AS issues
FROM a
