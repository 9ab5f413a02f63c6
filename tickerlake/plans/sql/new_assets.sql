-- Seen (acronym, name) pairs that no known-asset row matches exactly on both.
SELECT DISTINCT acronym AS symbol, name FROM quote_snapshots q
WHERE NOT EXISTS (SELECT 1 FROM known_assets k WHERE k.symbol = q.acronym AND k.name = q.name)
