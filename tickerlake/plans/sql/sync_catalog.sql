-- Every series that is due for a listed asset or registered, and the samples its removal takes away.
WITH due AS (
  SELECT DISTINCT prefix || ':' || symbol AS key
  FROM assets CROSS JOIN (VALUES ('LIVE_PRICE'), ('LIVE_VOLUME'), ('90_DAYS_PRICE'), ('90_DAYS_VOLUME'),
    ('90_DAYS_MOVING_AVERAGE_4D'), ('90_DAYS_UP_BOLLINGER_BAND_4D'), ('90_DAYS_LOW_BOLLINGER_BAND_4D'),
    ('90_DAYS_MOVING_AVERAGE_WEEK'), ('90_DAYS_UP_BOLLINGER_BAND_WEEK'), ('90_DAYS_LOW_BOLLINGER_BAND_WEEK')) m(prefix)
  WHERE symbol IS NOT NULL
), registered AS (
  SELECT DISTINCT key FROM series_catalog
), stored AS (
  SELECT key, count(DISTINCT ts_s) AS n FROM store_writes WHERE value IS NOT NULL GROUP BY key
)
SELECT coalesce(d.key, r.key) AS key,
  CASE WHEN d.key IS NULL THEN 'removed' WHEN r.key IS NULL THEN 'added' ELSE 'kept' END AS action,
  CASE WHEN d.key IS NULL THEN coalesce(n, 0) ELSE 0 END AS samples_removed
FROM due d FULL JOIN registered r ON d.key = r.key LEFT JOIN stored s ON s.key = r.key
