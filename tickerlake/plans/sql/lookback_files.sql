-- For each pending snapshot among the newest 30, it and the 29 snapshots before it.
WITH files AS (SELECT regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS file_name, max(file_modified) AS modified, count(*) AS rows FROM quote_snapshots GROUP BY 1),
r AS (SELECT file_name, row_number() OVER (ORDER BY date_trunc('minute', modified) DESC, file_name) - 1 AS rank FROM files),
t AS (SELECT file_name AS target, rank AS trank FROM r
      WHERE rank < 30 AND NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_name = r.file_name))
SELECT t.target, CAST(r.rank - t.trank AS INTEGER) AS position, r.file_name
FROM t JOIN r ON r.rank BETWEEN t.trank AND t.trank + 29
