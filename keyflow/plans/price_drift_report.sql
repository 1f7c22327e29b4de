-- Largest gap between the distributions of streamed and exported prices of each neighbourhood.
WITH feed_parts AS (
    SELECT topic, msg_partition, msg_offset, msg_ts, msg_key, msg_value,
           string_split(rtrim(msg_value, ','), ',') AS p
    FROM listing_feed
),
feed_fields AS (
    SELECT topic, msg_partition, msg_offset, msg_ts, msg_key, msg_value,
           CASE WHEN len(p) >= 2 THEN p[2] END AS neigh_key,
           CASE WHEN regexp_full_match(regexp_replace(p[3], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(p[3], '^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$', '', 'g') AS DOUBLE) END AS price
    FROM feed_parts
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
streamed AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, neigh_key, price FROM feed_fields
    WHERE neigh_key IS NOT NULL AND price IS NOT NULL
),
both_sides AS (
    SELECT neigh_key, price, 1 AS f, 0 AS e FROM streamed
    UNION ALL SELECT neigh_key, price, 0, 1 FROM listings
),
running AS (
    SELECT neigh_key, sum(f) OVER up_to AS f, sum(e) OVER up_to AS e, sum(f) OVER whole AS n_feed, sum(e) OVER whole AS n_export
    FROM both_sides
    WINDOW up_to AS (PARTITION BY neigh_key ORDER BY price RANGE UNBOUNDED PRECEDING), whole AS (PARTITION BY neigh_key)
)
SELECT neigh_key, CAST(n_feed AS BIGINT) AS n_feed, CAST(n_export AS BIGINT) AS n_export, max(abs(f / n_feed - e / n_export)) AS distance
FROM running WHERE n_feed > 0 AND n_export > 0 GROUP BY ALL
