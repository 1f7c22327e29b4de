-- Messages behind an earlier message of their partition.
WITH messages AS (
    SELECT DISTINCT topic, msg_partition, msg_offset, msg_ts FROM listing_feed
),
scanned AS (
    SELECT *, max(msg_ts) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM messages
)
SELECT topic, msg_partition, msg_offset, msg_ts, epoch_us(prev) - epoch_us(msg_ts) AS lateness_us
FROM scanned WHERE msg_ts < prev
