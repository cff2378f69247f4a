-- Missing, unreadable and span of valid event times per raw table and in topic message values.
WITH t AS (
    SELECT 'order_events' AS table_name, event_time FROM order_events
    UNION ALL SELECT 'payment_events', event_time FROM payment_events
    UNION ALL SELECT 'customer_events', event_time FROM customer_events
    UNION ALL SELECT 'inventory_events', event_time FROM inventory_events
    UNION ALL SELECT 'click_events', event_time FROM click_events
    UNION ALL SELECT 'topic_messages',
        CASE WHEN json_type(js) = 'OBJECT' THEN json_extract_string(js, '$.event_time') END
    FROM (SELECT CASE WHEN json_valid(msg_value) THEN msg_value END AS js FROM topic_messages)
), p AS (
    SELECT table_name, event_time,
           CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
                THEN timezone('UTC', try_cast(event_time AS timestamptz)) END AS ts
    FROM t
)
SELECT table_name, count(*) AS total_rows, count(*) FILTER (WHERE event_time IS NULL) AS null_times,
       count(*) FILTER (WHERE event_time IS NOT NULL AND ts IS NULL) AS invalid_times,
       min(ts) AS min_time, max(ts) AS max_time
FROM p GROUP BY table_name
