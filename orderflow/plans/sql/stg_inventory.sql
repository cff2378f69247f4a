-- Staging view of current stock per product and warehouse.
SELECT inventory_id, product_id, product_name, category, sku, supplier_id, warehouse_id, warehouse_location,
       quantity_on_hand, quantity_reserved, quantity_available, reorder_point, reorder_quantity, unit_cost, is_active,
       is_low_stock, last_restock_date, event_time
FROM silver_inventory WHERE product_id IS NOT NULL
