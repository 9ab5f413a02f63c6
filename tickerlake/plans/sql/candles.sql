-- Hourly and daily candles of the one-minute bars.
WITH m AS (
  SELECT ticker, ts, open, high, low, close, volume FROM minute_bars WHERE close IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, ts ORDER BY close DESC, volume DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, open DESC NULLS LAST) = 1
)
SELECT ticker, span, date_trunc(span, ts) AS start, arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open,
  max(high) AS high, min(low) AS low, arg_max(close, ts) AS close, sum(volume) AS volume, count(*) AS bars
FROM m CROSS JOIN (VALUES ('hour'), ('day')) s(span) GROUP BY ALL
