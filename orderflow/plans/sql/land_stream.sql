-- Landed messages: each input message once, with its five fields unchanged.
SELECT topic, msg_partition, msg_offset, msg_key, msg_value FROM topic_messages
