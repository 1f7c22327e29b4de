-- Streamed messages with their dictionary code.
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
)
SELECT k.topic, k.msg_partition, k.msg_offset, k.neigh_key, d.code, k.price
FROM keyed k JOIN neighbourhoods d ON k.neigh_key = d.neigh_key
WHERE k.price IS NOT NULL
