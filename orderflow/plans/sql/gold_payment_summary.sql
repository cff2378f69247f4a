-- Gold payment summary over silver_payments; rates and means rounded like Spark (6 places, then 2).
WITH g AS (
    SELECT payment_method, gateway, count(*) AS n, sum(amount) AS amt,
           sum(CAST(amount * 100 AS hugeint)) AS cents, sum(CAST(processing_time_ms AS hugeint)) AS ms,
           count(processing_time_ms) AS n_ms,
           count(*) FILTER (WHERE payment_status = 'captured') AS successful,
           count(*) FILTER (WHERE payment_status = 'failed') AS failed,
           count(*) FILTER (WHERE payment_status = 'refunded') AS refunded,
           count(*) FILTER (WHERE payment_status = 'disputed') AS disputed
    FROM silver_payments GROUP BY 1, 2
)
SELECT payment_method, gateway, n AS total_transactions, round(amt, 2) AS total_amount,
       CAST((2 * cents + n) // (2 * n) AS decimal(38,0)) / 100 AS avg_amount,
       CAST((2 * ms + n_ms) // (2 * n_ms) AS double) AS avg_processing_time_ms,
       successful, failed, refunded, disputed,
       CAST((2 * successful * 10000 + n) // (2 * n) AS double) / 100 AS success_rate,
       CAST((2 * failed * 10000 + n) // (2 * n) AS double) / 100 AS failure_rate
FROM g
