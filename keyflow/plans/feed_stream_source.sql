-- The feed as raw stream records.
SELECT topic, msg_partition AS shard, msg_offset AS seq, msg_ts, msg_value AS line FROM listing_feed
