-- Routing fields of each topic message: parsed flag, entity id, event time text and instant.
WITH v AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS js FROM topic_messages
), m AS (
    SELECT *, coalesce(json_type(js) = 'OBJECT', false) AS parsed,
           CASE topic WHEN 'ecom.orders' THEN '$.order_id' WHEN 'ecom.payments' THEN '$.payment_id'
                      WHEN 'ecom.customers' THEN '$.customer_id' WHEN 'ecom.inventory' THEN '$.inventory_id'
                      WHEN 'ecom.clickstream' THEN '$.event_id' END AS id_path
    FROM v
), f AS (
    SELECT *,
           CASE WHEN parsed AND json_type(js, id_path) = 'VARCHAR' THEN json_extract_string(js, id_path) END AS entity_id,
           CASE WHEN parsed AND json_type(js, '$.event_time') = 'VARCHAR' THEN json_extract_string(js, '$.event_time') END AS event_time
    FROM m
)
SELECT topic, msg_partition, msg_offset, msg_key, coalesce(parsed, false) AS parsed, entity_id, event_time,
       CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
            THEN timezone('UTC', try_cast(event_time AS timestamptz)) END AS event_ts
FROM f
