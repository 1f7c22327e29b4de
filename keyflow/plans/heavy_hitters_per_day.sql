-- Keys above 20 % of each UTC day's messages.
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
bucketed AS (
    SELECT to_timestamp((epoch_us(msg_ts) // 86400000000) * 86400) AS window_start, neigh_key FROM keyed
),
counts AS (SELECT window_start, neigh_key, count(*) AS n_events FROM bucketed GROUP BY ALL),
totals AS (SELECT window_start, sum(n_events) AS window_events FROM counts GROUP BY ALL)
SELECT c.window_start, c.window_start + INTERVAL 86400 SECOND AS window_end, c.neigh_key, c.n_events,
       CAST(t.window_events AS BIGINT) AS window_events
FROM counts c JOIN totals t USING (window_start)
WHERE c.n_events > 0.2 * t.window_events
