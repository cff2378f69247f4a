-- Daily mart with one row per order before summing; 'captured' counts as successful.
WITH o AS (
    SELECT DISTINCT order_id, order_date, order_year, order_month, total_amount, tax, shipping_cost, subtotal, payment_status
    FROM fct_orders_corrected
)
SELECT order_date, order_year, order_month, count(*) AS total_orders, sum(total_amount) AS total_revenue,
       CAST((2 * sum(CAST(total_amount * 100 AS hugeint)) * 10000 + count(*)) // (2 * count(*)) AS decimal(38,0)) / 1000000 AS avg_order_value,
       sum(tax) AS total_tax, sum(shipping_cost) AS total_shipping, sum(subtotal) AS total_subtotal,
       count(*) FILTER (WHERE payment_status = 'captured') AS successful_payments,
       count(*) FILTER (WHERE payment_status = 'failed') AS failed_payments
FROM o GROUP BY 1, 2, 3
