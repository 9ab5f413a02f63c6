-- Every metric prefix paired with every listed symbol, flagged when the catalog holds the key.
WITH prefixes(prefix) AS (
  VALUES ('LIVE_PRICE'), ('LIVE_VOLUME'), ('90_DAYS_PRICE'), ('90_DAYS_VOLUME'),
         ('90_DAYS_MOVING_AVERAGE_4D'), ('90_DAYS_UP_BOLLINGER_BAND_4D'), ('90_DAYS_LOW_BOLLINGER_BAND_4D'),
         ('90_DAYS_MOVING_AVERAGE_WEEK'), ('90_DAYS_UP_BOLLINGER_BAND_WEEK'), ('90_DAYS_LOW_BOLLINGER_BAND_WEEK')
), syms AS (SELECT DISTINCT symbol FROM assets WHERE symbol IS NOT NULL)
SELECT prefix, symbol, prefix || ':' || symbol AS key,
  (prefix || ':' || symbol) IN (SELECT key FROM series_catalog) AS registered
FROM prefixes CROSS JOIN syms
