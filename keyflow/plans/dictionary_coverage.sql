-- Keys the dictionary lacks, with their counts on each side.
WITH feed_parts AS (
    SELECT topic, msg_partition, msg_offset, msg_ts, msg_value,
           string_split(rtrim(msg_value, ','), ',') AS p
    FROM listing_feed
),
feed_fields AS (
    SELECT topic, msg_partition, msg_offset, msg_ts, msg_value,
           CASE WHEN len(p) >= 2 THEN p[2] END AS neigh_key,
           CASE WHEN regexp_full_match(regexp_replace(p[3], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(p[3], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS price
    FROM feed_parts
),
keyed AS (
    SELECT * FROM feed_fields WHERE neigh_key IS NOT NULL
),
listing_parts AS (
    SELECT line_id, source_file, line, string_split(rtrim(line, ','), ',') AS p
    FROM listing_lines
    WHERE NOT contains(line, 'neigh_id')
),
listing_typed AS (
    SELECT line_id, source_file, p[1] AS neigh_key, p[2] AS listing_id,
           CASE WHEN regexp_full_match(regexp_replace(p[5], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(p[5], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS price, CASE WHEN regexp_full_match(regexp_replace(p[6], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(p[6], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS label, len(p) AS n_fields
    FROM listing_parts
),
listings AS (
    SELECT line_id, source_file, neigh_key, listing_id, price, label
    FROM listing_typed
    WHERE n_fields >= 6 AND price IS NOT NULL AND label IS NOT NULL
),
fk AS (SELECT neigh_key, count(*) AS c FROM keyed GROUP BY neigh_key),
lk AS (SELECT neigh_key, count(*) AS c FROM listings GROUP BY neigh_key),
both_sides AS (
    SELECT coalesce(fk.neigh_key, lk.neigh_key) AS neigh_key,
           coalesce(fk.c, 0) AS feed_messages, coalesce(lk.c, 0) AS listing_rows
    FROM fk FULL OUTER JOIN lk ON fk.neigh_key = lk.neigh_key
)
SELECT * FROM both_sides WHERE neigh_key NOT IN (SELECT neigh_key FROM neighbourhoods)
