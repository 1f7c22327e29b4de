-- Days with far more messages of a key than its share of the seven days before suggests.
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
    SELECT DISTINCT topic, msg_partition, msg_offset, CAST(make_timestamp(epoch_us(msg_ts)) AS DATE) AS day, neigh_key
    FROM feed_fields WHERE neigh_key IS NOT NULL
),
per_key AS (SELECT day, neigh_key, count(*) AS c FROM messages GROUP BY ALL),
per_day AS (SELECT day, count(*) AS n FROM messages GROUP BY ALL),
weeks AS (
    SELECT d.day, d.n, sum(b.n) AS q FROM per_day d JOIN per_day b ON b.day BETWEEN d.day - 7 AND d.day - 1
    GROUP BY ALL HAVING count(*) = 7
),
compared AS (
    SELECT k.day, k.neigh_key, k.c, w.n,
           w.n * coalesce((SELECT sum(b.c) FROM per_key b WHERE b.neigh_key = k.neigh_key AND b.day BETWEEN k.day - 7 AND k.day - 1), 0) / w.q AS e
    FROM per_key k JOIN weeks w USING (day)
)
SELECT day, neigh_key, c AS n_messages, e AS expected, c / n AS share FROM compared WHERE c > e + 5 * sqrt(e + 1)
