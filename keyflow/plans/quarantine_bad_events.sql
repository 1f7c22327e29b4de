-- Unusable messages with the first reason that applies.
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
reasons AS (
    SELECT f.topic, f.msg_partition, f.msg_offset, f.msg_value,
           CASE WHEN f.msg_value IS NULL THEN 'null_value'
                WHEN f.neigh_key IS NULL THEN 'no_key'
                WHEN f.price IS NULL THEN 'bad_price'
                WHEN d.code IS NULL THEN 'unknown_key' END AS reason
    FROM feed_fields f LEFT JOIN neighbourhoods d ON f.neigh_key = d.neigh_key
)
SELECT * FROM reasons WHERE reason IS NOT NULL
