-- Each message once with the UTC date of its value's event time, else of its message timestamp.
WITH m AS (
    SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN json_extract_string(js, '$.event_time') END AS t
    FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value END AS js FROM topic_messages)
), d AS (
    SELECT *, coalesce(
        CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
             THEN CAST(timezone('UTC', try_cast(t AS timestamptz)) AS date) END,
        CAST(timezone('UTC', msg_timestamp) AS date)) AS day_
    FROM m
)
SELECT topic, msg_partition, msg_offset, CAST(year(day_) AS integer) AS year, CAST(month(day_) AS integer) AS month,
       CAST(day(day_) AS integer) AS day, msg_value
FROM d
