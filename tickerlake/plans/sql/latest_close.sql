-- Per ticker and UTC day, the last close of the minute bars and its time.
SELECT ticker, CAST(ts AS DATE) AS day, arg_max(close, (ts, close)) AS close,
       strftime(max(ts), '%H:%M:%S') AS last_time, count(DISTINCT ts) AS bars
FROM minute_bars WHERE close IS NOT NULL GROUP BY ticker, CAST(ts AS DATE)
