-- Exact repeats and versioned keys per raw event table.
WITH t AS (
    SELECT 'order_events' AS table_name, count(*) AS total_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM order_events)) AS distinct_rows,
           (SELECT count(*) FROM (SELECT order_id FROM (SELECT DISTINCT * FROM order_events) WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys
    FROM order_events
    UNION ALL
    SELECT 'payment_events', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM payment_events)),
           (SELECT count(*) FROM (SELECT payment_id FROM (SELECT DISTINCT * FROM payment_events) WHERE payment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM payment_events
    UNION ALL
    SELECT 'customer_events', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_events)),
           (SELECT count(*) FROM (SELECT customer_id FROM (SELECT DISTINCT * FROM customer_events) WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM customer_events
    UNION ALL
    SELECT 'inventory_events', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_events)),
           (SELECT count(*) FROM (SELECT inventory_id FROM (SELECT DISTINCT * FROM inventory_events) WHERE inventory_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM inventory_events
    UNION ALL
    SELECT 'click_events', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM click_events)),
           (SELECT count(*) FROM (SELECT event_id FROM (SELECT DISTINCT * FROM click_events) WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    FROM click_events
)
SELECT table_name, total_rows, distinct_rows, total_rows - distinct_rows AS repeated_rows, repeated_keys FROM t
