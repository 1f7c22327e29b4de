-- Per-file counts of line classes.
WITH lines AS (
    SELECT line_id, source_file, line, string_split(rtrim(line, ','), ',') AS p FROM listing_lines
),
typed AS (
    SELECT source_file, line, p[1] AS neigh_key,
           len(p) >= 6 AND CASE WHEN regexp_full_match(regexp_replace(p[5], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(p[5], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END IS NOT NULL AND CASE WHEN regexp_full_match(regexp_replace(p[6], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(p[6], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END IS NOT NULL AS ok
    FROM lines
),
classed AS (
    SELECT t.source_file,
           CASE WHEN contains(t.line, 'neigh_id') THEN 'header'
                WHEN length(regexp_replace(t.line, '[\x00-\x20\x7f]', '', 'g')) = 0 THEN 'blank'
                WHEN NOT t.ok THEN 'malformed'
                WHEN d.code IS NULL THEN 'unknown_key'
                ELSE 'good' END AS c
    FROM typed t LEFT JOIN neighbourhoods d ON t.neigh_key = d.neigh_key
)
SELECT source_file, count(*) AS n_lines,
       count(*) FILTER (WHERE c = 'header') AS n_header,
       count(*) FILTER (WHERE c = 'blank') AS n_blank,
       count(*) FILTER (WHERE c = 'malformed') AS n_malformed,
       count(*) FILTER (WHERE c = 'unknown_key') AS n_unknown_key,
       count(*) FILTER (WHERE c = 'good') AS n_good
FROM classed GROUP BY source_file
