-- Each page's quote rows numbered into consecutive packets of ten.
WITH t AS (
  SELECT page_id, fetched_at,
    regexp_extract(html, '(?is)<table\b[^>]*\bclass\s*=\s*["'']?(?:[^"''>]*\s)?markets-table(?:[\s"''][^>]*)?>(.*?)(?:</table\s*>|$)', 1) AS body,
    regexp_matches(html, '(?is)<table\b[^>]*\bclass\s*=\s*["'']?(?:[^"''>]*\s)?markets-table[\s"''>]') AS has_table
  FROM quote_pages
), r AS (
  SELECT page_id, fetched_at, string_split_regex(body, '(?i)<tr\b[^>]*>') AS pieces FROM t WHERE has_table
), rows AS (
  SELECT page_id, fetched_at, unnest(pieces[3:]) AS row_html, generate_subscripts(pieces[3:], 1) - 1 AS row_no FROM r
), cells AS (
  SELECT page_id, fetched_at, CAST(row_no AS INTEGER) AS row_no,
    list_transform(string_split_regex(regexp_extract(row_html, '(?is)^(.*?)(?:</tr\s*>.*)?$', 1), '(?i)<t[dh]\b[^>]*>')[2:],
      lambda c: regexp_replace(
        replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
          regexp_replace(c, '<[^>]*>', '', 'g'),
          '&nbsp;', chr(160)), '&#160;', chr(160)), '&#xa0;', chr(160)), '&#xA0;', chr(160)), '&lt;', '<'), '&gt;', '>'),
          '&quot;', '"'), '&#34;', '"'), '&#39;', ''''), '&#x27;', ''''), '&apos;', ''''), '&amp;', '&'),
        '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS c
  FROM rows
), toks AS (
  SELECT *, list_filter(string_split_regex(c[1], '[\s\x{00A0}]+'), lambda x: x <> '') AS t0,
            list_filter(string_split_regex(c[2], '[\s\x{00A0}]+'), lambda x: x <> '') AS t1
  FROM cells
)
, n AS (SELECT page_id, count(*) AS n_rows FROM toks GROUP BY page_id)
SELECT page_id, row_no, CAST(row_no // 10 AS INTEGER) AS packet_no, CAST(row_no % 10 AS INTEGER) AS slot,
  CAST(least(10, n_rows - (row_no // 10) * 10) AS INTEGER) AS packet_size
FROM toks JOIN n USING (page_id)
