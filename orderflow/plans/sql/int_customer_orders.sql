-- Profiles with line-level order metrics (compat) over silver_customers and silver_orders.
WITH m AS (
    SELECT customer_id, count(*) AS total_orders, sum(order_total) AS total_spent,
           CAST((2 * sum(CAST(order_total * 100 AS hugeint)) * 10000 + count(*)) // (2 * count(*)) AS decimal(38,0)) / 1000000 AS avg_order_value,
           min(event_time) AS first_order_date, max(event_time) AS last_order_date
    FROM silver_orders GROUP BY 1
)
SELECT c.customer_id, c.full_name, c.email, c.phone, c.gender, c.segment, c.address_city AS city,
       c.address_country AS country, c.signup_date, c.is_active, coalesce(m.total_orders, 0) AS total_orders,
       m.total_spent, m.avg_order_value, m.first_order_date, m.last_order_date
FROM silver_customers c LEFT JOIN m ON c.customer_id = m.customer_id
