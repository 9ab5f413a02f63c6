-- One row per quote object of each feed line that is a JSON array.
WITH arr AS (
  SELECT packet_id, received_at, json_extract(line, '$[*]') AS els FROM quote_packets
  WHERE json_valid(line) AND json_type(line) = 'ARRAY'
), el AS (
  SELECT packet_id, received_at, unnest(els) AS e, generate_subscripts(els, 1) - 1 AS position FROM arr
), quotes AS (
  SELECT packet_id, CAST(position AS INTEGER) AS position, received_at,
    CASE json_type(e, '$.acronym') WHEN 'VARCHAR' THEN json_extract_string(e, '$.acronym') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.acronym') AS VARCHAR) END AS acronym,
    CASE json_type(e, '$.name') WHEN 'VARCHAR' THEN json_extract_string(e, '$.name') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.name') AS VARCHAR) END AS name,
    CASE json_type(e, '$.price') WHEN 'VARCHAR' THEN json_extract_string(e, '$.price') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.price') AS VARCHAR) END AS price,
    CASE json_type(e, '$.volume') WHEN 'VARCHAR' THEN json_extract_string(e, '$.volume') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.volume') AS VARCHAR) END AS volume,
    CASE json_type(e, '$.extraction_time') WHEN 'VARCHAR' THEN json_extract_string(e, '$.extraction_time') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.extraction_time') AS VARCHAR) END AS extraction_time
  FROM el WHERE json_type(e) = 'OBJECT'
)
SELECT * FROM quotes
