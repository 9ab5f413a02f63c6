-- The two newest quote snapshots by modification minute, then name.
WITH files AS (SELECT regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS file_name, max(file_modified) AS modified, count(*) AS rows FROM quote_snapshots GROUP BY 1),
r AS (SELECT CAST(row_number() OVER (ORDER BY date_trunc('minute', modified) DESC, file_name) AS INTEGER) AS rank,
             file_name, date_trunc('minute', modified) AS modified FROM files)
SELECT rank, file_name, modified FROM r WHERE rank <= 2
