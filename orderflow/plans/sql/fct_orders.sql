-- Order fact rows (line x payment) with the UTC order date and its calendar parts.
SELECT order_id, customer_id, product_id, product_name, category, quantity, unit_price, discount, line_total,
       subtotal, tax, shipping_cost, total_amount, order_status, payment_method, payment_status, gateway,
       payment_amount, processing_time_ms, channel, promo_code, currency, CAST(order_date AS date) AS order_date,
       CAST(year(order_date) AS integer) AS order_year, CAST(month(order_date) AS integer) AS order_month,
       CAST(day(order_date) AS integer) AS order_day
FROM int_orders_payments
