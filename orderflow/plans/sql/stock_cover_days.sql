-- Days of stock cover per product at the sales rate of the 30 days before 2026-07-01.
WITH sold AS (
    SELECT product_id, sum(quantity) AS units_sold FROM silver_orders_corrected
    WHERE status IN ('confirmed', 'processing', 'shipped', 'delivered') AND product_id IS NOT NULL
      AND CAST(event_time AS date) >= DATE '2026-06-01' AND CAST(event_time AS date) < DATE '2026-07-01'
    GROUP BY 1
), stock AS (
    SELECT product_id, sum(quantity_available) AS available FROM silver_inventory GROUP BY 1
), j AS (
    SELECT coalesce(s.product_id, k.product_id) AS product_id, coalesce(k.available, 0) AS available,
           coalesce(s.units_sold, 0) AS units_sold
    FROM stock k FULL OUTER JOIN sold s ON k.product_id = s.product_id
)
SELECT product_id, available, units_sold, round(units_sold / 30.0, 4) AS daily_rate,
       CASE WHEN units_sold > 0 THEN round(available / (units_sold / 30.0), 2) END AS cover_days
FROM j
