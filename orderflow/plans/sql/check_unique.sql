-- Repeated identifiers in each raw event table.
WITH k AS (
    SELECT 'order_events' AS table_name, 'order_id' AS column_name, order_id AS v FROM order_events
    UNION ALL SELECT 'payment_events', 'payment_id', payment_id FROM payment_events
    UNION ALL SELECT 'customer_events', 'customer_id', customer_id FROM customer_events
    UNION ALL SELECT 'inventory_events', 'inventory_id', inventory_id FROM inventory_events
    UNION ALL SELECT 'click_events', 'event_id', event_id FROM click_events
), c AS (
    SELECT table_name, column_name, v, count(*) AS n FROM k WHERE v IS NOT NULL GROUP BY 1, 2, 3
)
SELECT table_name, column_name, count(*) FILTER (WHERE n > 1) AS repeated_values,
       coalesce(sum(n) FILTER (WHERE n > 1), 0) AS rows_in_repeats, count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM c GROUP BY 1, 2
