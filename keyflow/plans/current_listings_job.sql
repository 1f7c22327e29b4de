-- The newest state of every listing that is not withdrawn.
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
counting AS (
    SELECT DISTINCT topic, msg_key, msg_ts, msg_partition, msg_offset, neigh_key, price, msg_value IS NULL AS withdrawn
    FROM feed_fields
    WHERE msg_key IS NOT NULL AND (msg_value IS NULL OR (neigh_key IS NOT NULL AND price IS NOT NULL))
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic, msg_key ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC) AS place
    FROM counting
)
SELECT topic, msg_key, neigh_key, price, msg_ts FROM ranked WHERE place = 1 AND NOT withdrawn
