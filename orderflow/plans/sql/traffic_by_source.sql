-- Daily sessions, events and checkout sessions per utm_source over events with a valid time.
WITH e AS (
    SELECT DISTINCT ON (event_id) event_id, session_id, utm_source, lower(trim(event_type, ' ')) AS event_type,
           CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
                THEN timezone('UTC', try_cast(event_time AS timestamptz)) END AS ts
    FROM click_events
)
SELECT CAST(ts AS date) AS event_date, utm_source, count(DISTINCT session_id) AS sessions, count(*) AS events,
       count(DISTINCT CASE WHEN event_type = 'checkout_complete' THEN session_id END) AS checkouts
FROM e WHERE ts IS NOT NULL GROUP BY 1, 2
