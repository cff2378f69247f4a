-- Visitor sessions split by more than 30 minutes of inactivity, one window per visitor.
WITH e AS (
    SELECT DISTINCT ON (event_id) event_id, lower(trim(event_type, ' ')) AS event_type,
           coalesce(customer_id, anonymous_id) AS visitor_id,
           CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
                THEN timezone('UTC', try_cast(event_time AS timestamptz)) END AS ts
    FROM click_events
), g AS (
    SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_session
    FROM e WHERE ts IS NOT NULL AND visitor_id IS NOT NULL
    WINDOW w AS (PARTITION BY visitor_id ORDER BY ts)
), s AS (
    SELECT *, sum(new_session) OVER (PARTITION BY visitor_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT visitor_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'product_view') AS product_views,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (WHERE event_type = 'checkout_start') AS checkout_starts,
       count(*) FILTER (WHERE event_type = 'checkout_complete') AS checkouts
FROM s GROUP BY visitor_id, sid
