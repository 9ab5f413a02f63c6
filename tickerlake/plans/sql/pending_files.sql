-- Quote snapshots the ledger does not record, whatever its status.
WITH files AS (SELECT regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS file_name, max(file_modified) AS modified, count(*) AS rows FROM quote_snapshots GROUP BY 1)
SELECT file_name, modified, rows FROM files f
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l WHERE l.file_name = f.file_name)
