-- Each scraped acronym resolved to an asset-list symbol through the -USD ticker map.
WITH acr AS (SELECT DISTINCT acronym FROM quote_snapshots),
listed AS (SELECT DISTINCT symbol FROM assets WHERE symbol IS NOT NULL),
r AS (
  SELECT a.acronym, coalesce(t.symbol, CASE WHEN a.acronym IN (SELECT symbol FROM listed) THEN a.acronym END) AS symbol
  FROM acr a LEFT JOIN tickers t ON t.ticker = a.acronym || '-USD'
)
SELECT acronym, symbol, coalesce(symbol IN (SELECT symbol FROM listed), false) AS tracked FROM r
