-- Silver payments: newest valid version per payment_id, DuckDB dialect.
WITH p AS (
    SELECT DISTINCT
        payment_id, order_id, customer_id,
        lower(trim(payment_method, ' ')) AS payment_method,
        lower(trim(payment_status, ' ')) AS payment_status,
        try_cast(cast(amount AS varchar) AS decimal(10,2)) AS amount,
        currency, transaction_id,
        lower(trim(gateway, ' ')) AS gateway,
        gateway_response, card_last_four,
        billing_address.street AS billing_street, billing_address.city AS billing_city,
        billing_address.state AS billing_state, billing_address.zip_code AS billing_zip_code,
        billing_address.country AS billing_country,
        failure_reason,
        try_cast(processing_time_ms AS integer) AS processing_time_ms,
        CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
             THEN timezone('UTC', try_cast(event_time AS timestamptz)) END AS event_time
    FROM payment_events
    WHERE payment_id IS NOT NULL AND order_id IS NOT NULL AND amount IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY event_time DESC NULLS LAST) AS rn
    FROM p WHERE amount > 0
)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
