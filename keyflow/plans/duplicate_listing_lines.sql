-- Well-formed training lines that repeat verbatim.
WITH listing_parts AS (
    SELECT line_id, source_file, line, string_split(rtrim(line, ','), ',') AS p
    FROM listing_lines
    WHERE NOT contains(line, 'neigh_id')
),
listing_typed AS (
    SELECT line_id, source_file, line, p[1] AS neigh_key, p[2] AS listing_id,
           CASE WHEN regexp_full_match(regexp_replace(p[5], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(p[5], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS price, CASE WHEN regexp_full_match(regexp_replace(p[6], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(p[6], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS label, len(p) AS n_fields
    FROM listing_parts
),
listings AS (
    SELECT line_id, source_file, line
    FROM listing_typed
    WHERE n_fields >= 6 AND price IS NOT NULL AND label IS NOT NULL
)
SELECT line, count(*) AS n_copies, count(DISTINCT source_file) AS n_files, min(line_id) AS first_line_id
FROM listings GROUP BY line HAVING count(*) > 1
