-- Gold product performance (compat) over silver_orders revenue lines.
WITH r AS (
    SELECT * FROM silver_orders WHERE status IN ('confirmed', 'processing', 'shipped', 'delivered')
), g AS (
    SELECT product_id, product_name, category,
           sum(quantity) AS units, sum(line_total) AS rev, count(DISTINCT order_id) AS orders,
           count(unit_price) AS n, count(discount) AS n_pct,
           sum(CAST(unit_price * 100 AS hugeint)) AS price_cents,
           sum(CAST(discount * 10000 AS hugeint)) AS pct_cents
    FROM r GROUP BY 1, 2, 3
)
SELECT product_id, product_name, category, units AS total_units_sold, round(rev, 2) AS total_revenue,
       orders AS total_orders,
       CAST((2 * price_cents + n) // (2 * n) AS decimal(38,0)) / 100 AS avg_unit_price,
       CAST((2 * pct_cents + n_pct) // (2 * n_pct) AS decimal(38,0)) / 100 AS avg_discount_pct
FROM g
