-- Payment attempts per order over silver_payments, with the latest attempt's outcome.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC NULLS LAST, payment_id DESC) AS rn
    FROM silver_payments
)
SELECT order_id, count(*) AS attempts,
       count(*) FILTER (WHERE payment_status = 'captured') AS captured,
       count(*) FILTER (WHERE payment_status = 'failed') AS failed,
       max(CASE WHEN rn = 1 THEN payment_status END) AS latest_status,
       max(CASE WHEN rn = 1 THEN amount END) AS latest_amount,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM r GROUP BY order_id
