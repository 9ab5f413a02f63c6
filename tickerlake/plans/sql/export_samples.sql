-- Every deduplicated store sample, once: the first non-null write per (key, ts_s).
SELECT key, ts_s, arg_min(value, (written_at, write_id)) AS value
FROM store_writes WHERE key IS NOT NULL AND value IS NOT NULL
GROUP BY key, ts_s
