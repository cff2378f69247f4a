-- Revenue, units and distinct products per category over compat revenue lines.
WITH p AS (
    SELECT product_id, product_name, category, sum(quantity) AS units, round(sum(line_total), 2) AS rev
    FROM silver_orders WHERE status IN ('confirmed', 'processing', 'shipped', 'delivered')
    GROUP BY 1, 2, 3
)
SELECT category, sum(rev) AS total_revenue, sum(units) AS total_units, count(DISTINCT product_id) AS products
FROM p GROUP BY 1
