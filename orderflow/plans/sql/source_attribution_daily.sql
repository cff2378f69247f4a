-- Orders and revenue per UTC date and utm_source of the buyer's last sourced click within 24 hours.
WITH o AS (
    SELECT order_id, customer_id, event_time, sum(line_total) AS revenue
    FROM silver_orders_corrected
    WHERE status IN ('confirmed', 'processing', 'shipped', 'delivered') AND event_time IS NOT NULL
    GROUP BY 1, 2, 3
), t AS (
    SELECT customer_id, utm_source,
           timezone('UTC', try_cast(event_time AS timestamptz)) AS ts
    FROM (SELECT DISTINCT ON (event_id) * FROM click_events)
    WHERE customer_id IS NOT NULL AND utm_source IS NOT NULL
      AND regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
      AND try_cast(event_time AS timestamptz) IS NOT NULL
), a AS (
    SELECT o.*, CASE WHEN o.event_time - t.ts <= INTERVAL 24 HOUR THEN t.utm_source END AS utm_source
    FROM o ASOF LEFT JOIN t ON o.customer_id = t.customer_id AND o.event_time >= t.ts
)
SELECT CAST(event_time AS date) AS order_date, utm_source, count(*) AS orders, sum(revenue) AS revenue
FROM a GROUP BY 1, 2
