-- Each message's payload with its shard and seq.
SELECT msg_partition AS shard, msg_offset AS seq, msg_value AS line FROM listing_feed
