-- The ten latest dated rows of compat gold daily revenue.
SELECT order_date, total_revenue, total_orders, avg_order_value
FROM gold_daily_revenue WHERE order_date IS NOT NULL ORDER BY order_date DESC LIMIT 10
