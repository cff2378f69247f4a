-- Staging view of silver payments under reporting names.
SELECT payment_id, order_id, customer_id, transaction_id, payment_method, payment_status, gateway, amount, currency,
       card_last_four, processing_time_ms, failure_reason, billing_city, billing_country, event_time AS payment_date
FROM silver_payments WHERE payment_id IS NOT NULL
