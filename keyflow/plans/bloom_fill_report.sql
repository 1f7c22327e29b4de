-- Filter fill against observed false-positive rate per list.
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
list_buckets AS (
    SELECT list_id, neigh_key, CAST(abs((CASE WHEN list_reduce(CAST(flatten(list_transform(range(1, length(neigh_key) + 1), lambda i: CASE WHEN unicode(substr(neigh_key, i, 1)) >= 65536 THEN [55296 + (unicode(substr(neigh_key, i, 1)) - 65536) // 1024, 56320 + (unicode(substr(neigh_key, i, 1)) - 65536) % 1024] ELSE [unicode(substr(neigh_key, i, 1))] END)) AS BIGINT[]), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) >= 2147483648 THEN list_reduce(CAST(flatten(list_transform(range(1, length(neigh_key) + 1), lambda i: CASE WHEN unicode(substr(neigh_key, i, 1)) >= 65536 THEN [55296 + (unicode(substr(neigh_key, i, 1)) - 65536) // 1024, 56320 + (unicode(substr(neigh_key, i, 1)) - 65536) % 1024] ELSE [unicode(substr(neigh_key, i, 1))] END)) AS BIGINT[]), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) - 4294967296 ELSE list_reduce(CAST(flatten(list_transform(range(1, length(neigh_key) + 1), lambda i: CASE WHEN unicode(substr(neigh_key, i, 1)) >= 65536 THEN [55296 + (unicode(substr(neigh_key, i, 1)) - 65536) // 1024, 56320 + (unicode(substr(neigh_key, i, 1)) - 65536) % 1024] ELSE [unicode(substr(neigh_key, i, 1))] END)) AS BIGINT[]), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) END)) % 60 AS INTEGER) AS bucket FROM watch_lists
),
filters AS (
    SELECT list_id, count(DISTINCT neigh_key) AS n_keys, bit_or(CAST(1 AS BIGINT) << bucket) AS bits
    FROM list_buckets GROUP BY list_id
),
keyed_buckets AS (
    SELECT topic, msg_partition, msg_offset, neigh_key, CAST(abs((CASE WHEN list_reduce(CAST(flatten(list_transform(range(1, length(neigh_key) + 1), lambda i: CASE WHEN unicode(substr(neigh_key, i, 1)) >= 65536 THEN [55296 + (unicode(substr(neigh_key, i, 1)) - 65536) // 1024, 56320 + (unicode(substr(neigh_key, i, 1)) - 65536) % 1024] ELSE [unicode(substr(neigh_key, i, 1))] END)) AS BIGINT[]), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) >= 2147483648 THEN list_reduce(CAST(flatten(list_transform(range(1, length(neigh_key) + 1), lambda i: CASE WHEN unicode(substr(neigh_key, i, 1)) >= 65536 THEN [55296 + (unicode(substr(neigh_key, i, 1)) - 65536) // 1024, 56320 + (unicode(substr(neigh_key, i, 1)) - 65536) % 1024] ELSE [unicode(substr(neigh_key, i, 1))] END)) AS BIGINT[]), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) - 4294967296 ELSE list_reduce(CAST(flatten(list_transform(range(1, length(neigh_key) + 1), lambda i: CASE WHEN unicode(substr(neigh_key, i, 1)) >= 65536 THEN [55296 + (unicode(substr(neigh_key, i, 1)) - 65536) // 1024, 56320 + (unicode(substr(neigh_key, i, 1)) - 65536) % 1024] ELSE [unicode(substr(neigh_key, i, 1))] END)) AS BIGINT[]), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) END)) % 60 AS INTEGER) AS bucket FROM keyed
),
key_counts AS (SELECT neigh_key, bucket, count(*) AS n FROM keyed_buckets GROUP BY neigh_key, bucket),
tagged AS (
    SELECT f.list_id, c.neigh_key, c.bucket, c.n, CASE WHEN ((f.bits >> c.bucket) & 1) = 1 THEN 'PASS' ELSE 'BLOCKED' END AS verdict
    FROM key_counts c CROSS JOIN filters f
),
members AS (SELECT DISTINCT list_id, neigh_key FROM watch_lists),
others AS (
    SELECT t.* FROM tagged t
    WHERE NOT EXISTS (SELECT 1 FROM members m WHERE m.list_id = t.list_id AND m.neigh_key = t.neigh_key)
),
observed AS (
    SELECT list_id, count(*) AS n_other_keys, count(*) FILTER (WHERE verdict = 'PASS') AS n_fp FROM others GROUP BY list_id
)
SELECT f.list_id, f.n_keys, CAST(bit_count(f.bits) AS INTEGER) AS bits_set, bit_count(f.bits) / 60.0 AS fill_ratio,
       coalesce(o.n_other_keys, 0) AS n_other_keys, coalesce(o.n_fp, 0) AS n_false_positive_keys,
       o.n_fp / o.n_other_keys AS observed_fp_rate
FROM filters f LEFT JOIN observed o USING (list_id)
