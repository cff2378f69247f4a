-- Gold daily revenue (compat) over silver_orders.
WITH o AS (
    SELECT order_id, CAST(event_time AS date) AS order_date,
           sum(line_total) AS rev, sum(tax) AS tax, sum(shipping_cost) AS ship, sum(subtotal) AS sub
    FROM silver_orders GROUP BY 1, 2
), d AS (
    SELECT order_date, sum(rev) AS rev, count(*) AS n, sum(CAST(rev * 100 AS hugeint)) AS rev_cents,
           sum(tax) AS tax, sum(ship) AS ship, sum(sub) AS sub
    FROM o GROUP BY 1
)
SELECT order_date, round(rev, 2) AS total_revenue, n AS total_orders,
       CAST((2 * rev_cents + n) // (2 * n) AS decimal(38,0)) / 100 AS avg_order_value,
       round(tax, 2) AS total_tax, round(ship, 2) AS total_shipping, round(sub, 2) AS total_subtotal
FROM d
