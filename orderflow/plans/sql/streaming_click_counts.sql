-- Distinct events and known visitors per UTC hour and cleaned event type, valid times only.
WITH e AS (
    SELECT DISTINCT ON (event_id) event_id, lower(trim(event_type, ' ')) AS event_type,
           coalesce(customer_id, anonymous_id) AS visitor_id,
           CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
                THEN timezone('UTC', try_cast(event_time AS timestamptz)) END AS ts
    FROM click_events
)
SELECT date_trunc('hour', ts) AS window_start, event_type, count(*) AS events, count(DISTINCT visitor_id) AS visitors
FROM e WHERE ts IS NOT NULL GROUP BY 1, 2
