-- Daily revenue mart (compat): fact rows are lines x payments over silver_orders and silver_payments.
WITH f AS (
    SELECT o.order_id, CAST(o.event_time AS date) AS order_date, o.order_total AS total_amount,
           o.tax, o.shipping_cost, o.subtotal, p.payment_status
    FROM silver_orders o LEFT JOIN silver_payments p ON o.order_id = p.order_id
)
SELECT order_date, CAST(year(order_date) AS integer) AS order_year, CAST(month(order_date) AS integer) AS order_month,
       count(order_id) AS total_orders, sum(total_amount) AS total_revenue,
       CAST((2 * sum(CAST(total_amount * 100 AS hugeint)) * 10000 + count(*)) // (2 * count(*)) AS decimal(38,0)) / 1000000 AS avg_order_value,
       sum(tax) AS total_tax, sum(shipping_cost) AS total_shipping, sum(subtotal) AS total_subtotal,
       count(*) FILTER (WHERE payment_status = 'success') AS successful_payments,
       count(*) FILTER (WHERE payment_status = 'failed') AS failed_payments
FROM f GROUP BY 1, 2, 3
