-- Gold lifetime value (compat) over silver_orders revenue lines and silver_customers; as_of 2026-07-01.
WITH r AS (
    SELECT * FROM silver_orders WHERE status IN ('confirmed', 'processing', 'shipped', 'delivered')
), m AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders, round(sum(line_total), 2) AS total_spent,
           CAST((2 * sum(CAST(line_total * 100 AS hugeint)) + count(*)) // (2 * count(*)) AS decimal(38,0)) / 100 AS avg_order_value,
           min(CAST(event_time AS date)) AS first_order_date, max(CAST(event_time AS date)) AS last_order_date
    FROM r GROUP BY 1
)
SELECT m.customer_id, total_orders, total_spent, avg_order_value, first_order_date, last_order_date,
       date_diff('day', first_order_date, DATE '2026-07-01') AS days_as_customer,
       coalesce(c.full_name, 'Unknown Customer') AS full_name, coalesce(c.email, 'not_available') AS email,
       coalesce(c.segment, 'unknown') AS segment, coalesce(c.is_active, false) AS is_active, c.signup_date,
       round(avg_order_value * total_orders, 2) AS ltv_score
FROM m LEFT JOIN silver_customers c ON m.customer_id = c.customer_id
