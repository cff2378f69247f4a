-- Revenue, orders and average order value by date from the compat daily mart.
SELECT order_date, total_revenue, total_orders, avg_order_value FROM revenue_daily WHERE order_date IS NOT NULL
