-- Every silver order line paired with every silver payment of its order (compat).
SELECT o.order_id, o.customer_id, o.product_id, o.product_name, o.category, o.quantity, o.unit_price, o.discount,
       o.line_total, o.subtotal, o.tax, o.shipping_cost, o.order_total AS total_amount, o.status AS order_status,
       o.channel, o.promo_code, o.currency, o.event_time AS order_date,
       p.payment_id, p.payment_method, p.payment_status, p.gateway, p.amount AS payment_amount,
       p.processing_time_ms, p.failure_reason
FROM silver_orders o LEFT JOIN silver_payments p ON o.order_id = p.order_id
