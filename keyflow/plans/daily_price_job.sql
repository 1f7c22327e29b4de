-- Messages, listings and median price per UTC day and known neighbourhood.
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
messages AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, CAST(make_timestamp(epoch_us(msg_ts)) AS DATE) AS day, msg_key, neigh_key, price
    FROM feed_fields
    WHERE price IS NOT NULL AND neigh_key IN (SELECT neigh_key FROM neighbourhoods)
)
SELECT day, neigh_key, count(*) AS n_messages, count(DISTINCT msg_key) AS n_listings, median(price) AS median_price
FROM messages GROUP BY day, neigh_key
