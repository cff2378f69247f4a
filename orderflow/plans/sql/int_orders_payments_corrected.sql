-- Each corrected order line with its order's latest payment (ties to the highest payment_id).
WITH p AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC NULLS LAST, payment_id DESC) AS rn
    FROM silver_payments
)
SELECT o.order_id, o.customer_id, o.product_id, o.product_name, o.category, o.quantity, o.unit_price, o.discount,
       o.line_total, o.subtotal, o.tax, o.shipping_cost, o.order_total AS total_amount, o.status AS order_status,
       o.channel, o.promo_code, o.currency, o.event_time AS order_date,
       p.payment_id, p.payment_method, p.payment_status, p.gateway, p.amount AS payment_amount,
       p.processing_time_ms, p.failure_reason, o.line_no
FROM silver_orders_corrected o LEFT JOIN (SELECT * FROM p WHERE rn = 1) p ON o.order_id = p.order_id
