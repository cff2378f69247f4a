-- Staging view of compat silver order lines under reporting names.
SELECT order_id, customer_id, product_id, product_name, category, quantity, unit_price, discount, line_total, subtotal,
       tax, shipping_cost, shipping_method, order_total AS total_amount, status AS order_status, channel, promo_code,
       currency, item_count, shipping_city, shipping_country, shipping_state, event_time AS order_date
FROM silver_orders WHERE order_id IS NOT NULL
