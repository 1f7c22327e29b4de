-- One row per message.
SELECT DISTINCT topic, msg_partition, msg_offset, msg_ts, msg_key, msg_value FROM listing_feed
