-- Series of every metric and listed asset that the catalog does not hold yet, with labels.
WITH metrics(alias, prefix, description) AS (
  VALUES ('live_price', 'LIVE_PRICE', 'LIVE PRICE'),
         ('live_volume', 'LIVE_VOLUME', 'LIVE VOLUME'),
         ('90_days_price', '90_DAYS_PRICE', '90 DAYS PRICE'),
         ('90_days_volume', '90_DAYS_VOLUME', '90 DAYS VOLUME'),
         ('90_days_moving_average_4_days', '90_DAYS_MOVING_AVERAGE_4D', '90 MOVING AVERAGE 4 DAYS PRICE'),
         ('90_days_up_bollinger_4_days', '90_DAYS_UP_BOLLINGER_BAND_4D', '90 DAYS UPPER BOLLINGER BAND 4 DAYS'),
         ('90_days_low_bollinger_4_days', '90_DAYS_LOW_BOLLINGER_BAND_4D', '90 DAYS LOWER BOLLINGER BAND 4 DAYS'),
         ('90_days_moving_average_week', '90_DAYS_MOVING_AVERAGE_WEEK', '90 MOVING AVERAGE WEEK PRICE'),
         ('90_days_up_bollinger_week', '90_DAYS_UP_BOLLINGER_BAND_WEEK', '90 DAYS UPPER BOLLINGER BAND WEEK'),
         ('90_days_low_bollinger_week', '90_DAYS_LOW_BOLLINGER_BAND_WEEK', '90 DAYS LOWER BOLLINGER BAND WEEK')
),
named AS (
  SELECT symbol, arg_max(name, pos) AS name
  FROM (SELECT *, row_number() OVER () AS pos FROM assets) WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT m.prefix || ':' || n.symbol AS key, m.alias AS metric, n.symbol,
  MAP {'SYMBOL': n.symbol, 'NAME': upper(n.name), 'DESC': m.description || ' OF ' || upper(n.name)} AS labels
FROM named n CROSS JOIN metrics m
WHERE m.prefix || ':' || n.symbol NOT IN (SELECT key FROM series_catalog)
