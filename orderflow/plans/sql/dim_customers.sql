-- Customer dimension: profiles with line-level order metrics, tier and days since signup (as of 2026-07-01).
SELECT *, CASE WHEN total_spent >= 1000 THEN 'high_value' WHEN total_spent >= 500 THEN 'mid_value' ELSE 'low_value' END AS customer_tier,
       CAST(date_diff('day', signup_date, DATE '2026-07-01') AS integer) AS days_as_customer
FROM int_customer_orders
