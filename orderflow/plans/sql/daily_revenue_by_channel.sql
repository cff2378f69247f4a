-- Revenue lines of corrected orders per UTC date and channel, header totals once per order.
WITH o AS (
    SELECT order_id, CAST(event_time AS date) AS order_date, channel, sum(line_total) AS revenue, max(order_total) AS order_total
    FROM silver_orders_corrected WHERE status IN ('confirmed', 'processing', 'shipped', 'delivered')
    GROUP BY 1, 2, 3
)
SELECT order_date, channel, count(*) AS orders, sum(revenue) AS revenue, sum(order_total) AS order_total FROM o GROUP BY 1, 2
