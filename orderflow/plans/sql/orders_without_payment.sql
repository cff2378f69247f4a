-- Corrected orders whose order_id matches no silver payment.
SELECT DISTINCT order_id, customer_id, status, order_total, event_time
FROM silver_orders_corrected o
WHERE NOT EXISTS (SELECT 1 FROM silver_payments p WHERE p.order_id = o.order_id)
