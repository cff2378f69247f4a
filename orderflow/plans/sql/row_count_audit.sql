-- Raw and cleaned (compat silver) row counts per silver table.
SELECT 'orders' AS table_name, (SELECT count(*) FROM order_events) AS raw_rows, (SELECT count(*) FROM silver_orders) AS clean_rows,
       (SELECT count(*) FROM order_events) - (SELECT count(*) FROM silver_orders) AS dropped_rows
UNION ALL
SELECT 'payments', (SELECT count(*) FROM payment_events), (SELECT count(*) FROM silver_payments),
       (SELECT count(*) FROM payment_events) - (SELECT count(*) FROM silver_payments)
UNION ALL
SELECT 'customers', (SELECT count(*) FROM customer_events), (SELECT count(*) FROM silver_customers),
       (SELECT count(*) FROM customer_events) - (SELECT count(*) FROM silver_customers)
UNION ALL
SELECT 'inventory', (SELECT count(*) FROM inventory_events), (SELECT count(*) FROM silver_inventory),
       (SELECT count(*) FROM inventory_events) - (SELECT count(*) FROM silver_inventory)
