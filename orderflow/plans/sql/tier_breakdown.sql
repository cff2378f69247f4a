-- Customers and spend per value tier with their shares of all customers and all spend.
WITH t AS (
    SELECT customer_tier, count(*) AS customers, coalesce(sum(total_spent), 0) AS total_spent FROM dim_customers GROUP BY 1
), a AS (
    SELECT *, sum(customers) OVER () AS all_c, sum(total_spent) OVER () AS all_s FROM t
)
SELECT customer_tier, customers, total_spent,
       CAST((2 * customers * 10000 + all_c) // (2 * all_c) AS double) / 100 AS customer_share_pct,
       CASE WHEN all_s = 0 THEN 0.0
            ELSE CAST((2 * CAST(total_spent * 100 AS hugeint) * 10000 + CAST(all_s * 100 AS hugeint)) // (2 * CAST(all_s * 100 AS hugeint)) AS double) / 100 END AS spend_share_pct
FROM a
