-- One 60-bit filter per allow-list.
WITH list_buckets AS (
    SELECT list_id, neigh_key, CAST(abs((CASE WHEN list_reduce(CAST(flatten(list_transform(range(1, length(neigh_key) + 1), lambda i: CASE WHEN unicode(substr(neigh_key, i, 1)) >= 65536 THEN [55296 + (unicode(substr(neigh_key, i, 1)) - 65536) // 1024, 56320 + (unicode(substr(neigh_key, i, 1)) - 65536) % 1024] ELSE [unicode(substr(neigh_key, i, 1))] END)) AS BIGINT[]), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) >= 2147483648 THEN list_reduce(CAST(flatten(list_transform(range(1, length(neigh_key) + 1), lambda i: CASE WHEN unicode(substr(neigh_key, i, 1)) >= 65536 THEN [55296 + (unicode(substr(neigh_key, i, 1)) - 65536) // 1024, 56320 + (unicode(substr(neigh_key, i, 1)) - 65536) % 1024] ELSE [unicode(substr(neigh_key, i, 1))] END)) AS BIGINT[]), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) - 4294967296 ELSE list_reduce(CAST(flatten(list_transform(range(1, length(neigh_key) + 1), lambda i: CASE WHEN unicode(substr(neigh_key, i, 1)) >= 65536 THEN [55296 + (unicode(substr(neigh_key, i, 1)) - 65536) // 1024, 56320 + (unicode(substr(neigh_key, i, 1)) - 65536) % 1024] ELSE [unicode(substr(neigh_key, i, 1))] END)) AS BIGINT[]), lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) END)) % 60 AS INTEGER) AS bucket FROM watch_lists
),
filters AS (
    SELECT list_id, count(DISTINCT neigh_key) AS n_keys, bit_or(CAST(1 AS BIGINT) << bucket) AS bits
    FROM list_buckets GROUP BY list_id
)
SELECT list_id, n_keys, bits FROM filters
