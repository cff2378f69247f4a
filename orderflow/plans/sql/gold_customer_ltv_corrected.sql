-- Gold lifetime value (corrected): average per order over corrected revenue lines; as_of 2026-07-01.
WITH r AS (
    SELECT * FROM silver_orders_corrected WHERE status IN ('confirmed', 'processing', 'shipped', 'delivered')
), m AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders, round(sum(line_total), 2) AS total_spent,
           min(CAST(event_time AS date)) AS first_order_date, max(CAST(event_time AS date)) AS last_order_date
    FROM r GROUP BY 1
), a AS (
    SELECT *, CAST((2 * CAST(total_spent * 100 AS hugeint) + total_orders) // (2 * total_orders) AS decimal(38,0)) / 100 AS avg_order_value
    FROM m
)
SELECT a.customer_id, total_orders, total_spent, avg_order_value, first_order_date, last_order_date,
       date_diff('day', first_order_date, DATE '2026-07-01') AS days_as_customer,
       coalesce(c.full_name, 'Unknown Customer') AS full_name, coalesce(c.email, 'not_available') AS email,
       coalesce(c.segment, 'unknown') AS segment, coalesce(c.is_active, false) AS is_active, c.signup_date,
       round(avg_order_value * total_orders, 2) AS ltv_score
FROM a LEFT JOIN silver_customers c ON a.customer_id = c.customer_id
