-- Usage, success and failure rates per payment method over distinct (order, method, gateway, status) fact tuples.
WITH t AS (
    SELECT DISTINCT o.order_id, p.payment_method, p.gateway, p.payment_status
    FROM silver_orders o JOIN silver_payments p ON o.order_id = p.order_id
    WHERE p.payment_method IS NOT NULL
), g AS (
    SELECT payment_method, count(*) AS uses, count(*) FILTER (WHERE payment_status = 'captured') AS successful,
           count(*) FILTER (WHERE payment_status = 'failed') AS failed
    FROM t GROUP BY 1
)
SELECT payment_method, uses, successful, failed,
       CAST((2 * successful * 10000 + uses) // (2 * uses) AS double) / 100 AS success_rate,
       CAST((2 * failed * 10000 + uses) // (2 * uses) AS double) / 100 AS failure_rate
FROM g
