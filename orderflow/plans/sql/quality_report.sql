-- The seventeen not-null and unique checks over the compat staging and mart models.
WITH c AS (
    SELECT 'stg_orders' AS model, 'order_id' AS column_name, 'not_null' AS "check", count(*) FILTER (WHERE order_id IS NULL) AS failures FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM stg_orders
    UNION ALL SELECT 'stg_orders', 'total_amount', 'not_null', count(*) FILTER (WHERE total_amount IS NULL) FROM stg_orders
    UNION ALL SELECT 'stg_payments', 'payment_id', 'not_null', count(*) FILTER (WHERE payment_id IS NULL) FROM stg_payments
    UNION ALL SELECT 'stg_payments', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL) FROM stg_payments
    UNION ALL SELECT 'stg_payments', 'payment_status', 'not_null', count(*) FILTER (WHERE payment_status IS NULL) FROM stg_payments
    UNION ALL SELECT 'stg_customers', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM stg_customers
    UNION ALL SELECT 'stg_customers', 'email', 'not_null', count(*) FILTER (WHERE email IS NULL) FROM stg_customers
    UNION ALL SELECT 'stg_inventory', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM stg_inventory
    UNION ALL SELECT 'fct_orders', 'order_id', 'not_null', count(*) FILTER (WHERE order_id IS NULL) FROM fct_orders
    UNION ALL SELECT 'fct_orders', 'total_amount', 'not_null', count(*) FILTER (WHERE total_amount IS NULL) FROM fct_orders
    UNION ALL SELECT 'dim_customers', 'customer_id', 'not_null', count(*) FILTER (WHERE customer_id IS NULL) FROM dim_customers
    UNION ALL SELECT 'dim_products', 'product_id', 'not_null', count(*) FILTER (WHERE product_id IS NULL) FROM dim_products
    UNION ALL SELECT 'revenue_daily', 'order_date', 'not_null', count(*) FILTER (WHERE order_date IS NULL) FROM revenue_daily
    UNION ALL SELECT 'stg_payments', 'payment_id', 'unique', count(*) FROM (SELECT payment_id FROM stg_payments WHERE payment_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'stg_customers', 'customer_id', 'unique', count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'dim_customers', 'customer_id', 'unique', count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
)
SELECT model, column_name, "check", failures, failures = 0 AS passed FROM c
