-- The ten smallest keys (compared as text, NULL first) of each compat silver table.
WITH k AS (
    SELECT 'silver_orders' AS table_name, order_id AS k0, product_id AS k1 FROM silver_orders
    UNION ALL SELECT 'silver_payments', payment_id, NULL FROM silver_payments
    UNION ALL SELECT 'silver_customers', customer_id, NULL FROM silver_customers
    UNION ALL SELECT 'silver_inventory', product_id, warehouse_id FROM silver_inventory
), r AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY k0 ASC NULLS FIRST, k1 ASC NULLS FIRST) AS rank FROM k
)
SELECT table_name, CAST(rank AS integer) AS rank,
       CASE WHEN table_name IN ('silver_orders', 'silver_inventory') THEN coalesce(k0, '') || '|' || coalesce(k1, '') ELSE coalesce(k0, '') END AS row_key
FROM r WHERE rank <= 10
