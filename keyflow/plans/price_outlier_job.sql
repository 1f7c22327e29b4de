-- Priced messages outside the believable range of their neighbourhood.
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
positive AS (SELECT neigh_key, ln(price) AS p FROM listings WHERE price > 0),
own AS (
    SELECT neigh_key, quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.75) AS q3 FROM positive GROUP BY neigh_key HAVING count(*) >= 20
),
overall AS (SELECT quantile_cont(p, 0.25) AS q1, quantile_cont(p, 0.75) AS q3 FROM positive),
ranged AS (
    SELECT f.topic, f.msg_partition, f.msg_offset, f.neigh_key, f.price, coalesce(o.q1, a.q1) AS q1, coalesce(o.q3, a.q3) AS q3
    FROM feed_fields f LEFT JOIN own o USING (neigh_key), overall a
    WHERE f.neigh_key IS NOT NULL AND f.price IS NOT NULL
)
SELECT topic, msg_partition, msg_offset, neigh_key, price, exp(q1 - 3 * (q3 - q1)) AS low_price, exp(q3 + 3 * (q3 - q1)) AS high_price
FROM ranged WHERE price < exp(q1 - 3 * (q3 - q1)) OR price > exp(q3 + 3 * (q3 - q1))
