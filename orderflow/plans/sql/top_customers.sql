-- The ten buying customers with the highest compat spend, ties by customer_id.
WITH r AS (
    SELECT * FROM silver_orders WHERE status IN ('confirmed', 'processing', 'shipped', 'delivered')
), m AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders, round(sum(line_total), 2) AS total_spent,
           CAST((2 * sum(CAST(line_total * 100 AS hugeint)) + count(*)) // (2 * count(*)) AS decimal(38,0)) / 100 AS avg_order_value
    FROM r GROUP BY 1
), j AS (
    SELECT m.*, coalesce(c.full_name, 'Unknown Customer') AS full_name, coalesce(c.segment, 'unknown') AS segment,
           round(avg_order_value * total_orders, 2) AS ltv_score
    FROM m LEFT JOIN silver_customers c ON m.customer_id = c.customer_id
)
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, customer_id) AS integer) AS rank,
       customer_id, full_name, segment, total_orders, total_spent, avg_order_value, ltv_score
FROM j ORDER BY total_spent DESC, customer_id LIMIT 10
