-- Low and out-of-stock rows over silver_inventory with restock date and days since it (as of 2026-07-01).
WITH d AS (
    SELECT *, CASE WHEN quantity_available = 0 THEN 'out_of_stock' WHEN is_low_stock THEN 'low_stock' ELSE 'in_stock' END AS stock_status,
           CASE WHEN regexp_matches(last_restock_date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(last_restock_date AS date) END AS restock_date
    FROM silver_inventory
)
SELECT product_id, warehouse_id, product_name, warehouse_location, stock_status, quantity_on_hand, quantity_available,
       reorder_point, restock_date, date_diff('day', restock_date, DATE '2026-07-01') AS days_since_restock
FROM d WHERE stock_status IN ('low_stock', 'out_of_stock')
