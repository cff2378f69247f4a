-- Product dimension over silver_inventory with its stock status.
SELECT product_id, product_name, category, sku, supplier_id, warehouse_id, warehouse_location,
       quantity_on_hand, quantity_reserved, quantity_available, reorder_point, unit_cost, is_active, is_low_stock,
       CASE WHEN quantity_available = 0 THEN 'out_of_stock' WHEN is_low_stock THEN 'low_stock' ELSE 'in_stock' END AS stock_status,
       last_restock_date, event_time AS last_updated
FROM silver_inventory
