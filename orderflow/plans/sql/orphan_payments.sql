-- Silver payments whose order_id appears in no order event.
SELECT payment_id, order_id, payment_status, amount, event_time
FROM silver_payments p
WHERE NOT EXISTS (SELECT 1 FROM order_events o WHERE o.order_id = p.order_id)
