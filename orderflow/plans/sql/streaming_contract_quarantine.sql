-- Quarantined messages: each invalid message once with its value and violations.
SELECT m.topic, m.msg_partition, m.msg_offset, m.msg_value, v.violations
FROM topic_messages m JOIN validate_event_contracts v
  ON m.topic = v.topic AND m.msg_partition = v.msg_partition AND m.msg_offset = v.msg_offset
WHERE NOT v.is_valid
