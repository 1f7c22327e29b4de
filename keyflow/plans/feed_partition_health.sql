-- Per-partition delivery, gap and lateness report.
WITH per_message AS (
    SELECT topic, msg_partition, msg_offset, any_value(msg_ts) AS msg_ts, count(*) AS copies
    FROM listing_feed GROUP BY ALL
),
scanned AS (
    SELECT *, max(msg_ts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM per_message
),
late AS (
    SELECT topic, msg_partition, count(*) AS n_late, max(epoch_us(prev) - epoch_us(msg_ts)) AS max_lateness_us
    FROM scanned WHERE msg_ts < prev GROUP BY ALL
),
counts AS (
    SELECT topic, msg_partition, CAST(sum(copies) AS BIGINT) AS n_deliveries, count(*) AS n_messages,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
    FROM per_message GROUP BY ALL
)
SELECT c.topic, c.msg_partition, c.n_deliveries, c.n_messages, c.n_deliveries - c.n_messages AS n_copies,
       c.first_offset, c.last_offset, c.last_offset - c.first_offset + 1 - c.n_messages AS missing_offsets,
       coalesce(l.n_late, 0) AS n_late, l.max_lateness_us
FROM counts c LEFT JOIN late l USING (topic, msg_partition)
