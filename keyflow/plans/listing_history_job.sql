-- Periods of equal neighbourhood and price of every listing.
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
by_time AS (
    SELECT * FROM counting
    QUALIFY row_number() OVER (PARTITION BY topic, msg_key, msg_ts ORDER BY msg_partition DESC, msg_offset DESC) = 1
),
marked AS (
    SELECT *, row_number() OVER w = 1 OR lag(neigh_key) OVER w IS DISTINCT FROM neigh_key
              OR lag(price) OVER w IS DISTINCT FROM price OR lag(withdrawn) OVER w <> withdrawn AS starts
    FROM by_time WINDOW w AS (PARTITION BY topic, msg_key ORDER BY msg_ts)
),
periods AS (
    SELECT *, lead(msg_ts) OVER (PARTITION BY topic, msg_key ORDER BY msg_ts) AS valid_to FROM marked WHERE starts
)
SELECT topic, msg_key, neigh_key, price, msg_ts AS valid_from, valid_to FROM periods WHERE NOT withdrawn
