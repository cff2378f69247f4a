-- Buyers in silver_orders with no silver_customers row.
SELECT customer_id, count(DISTINCT order_id) AS orders, min(event_time) AS first_order_time
FROM silver_orders o
WHERE NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = o.customer_id)
GROUP BY customer_id
