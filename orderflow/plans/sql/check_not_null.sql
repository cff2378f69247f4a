-- NULL rows per column of each compat silver table (every column but the run stamp).
WITH n AS (
    SELECT 'silver_orders' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'item_count' AS column_name, count(*) FILTER (WHERE item_count IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'subtotal' AS column_name, count(*) FILTER (WHERE subtotal IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'tax' AS column_name, count(*) FILTER (WHERE tax IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'shipping_cost' AS column_name, count(*) FILTER (WHERE shipping_cost IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'order_total' AS column_name, count(*) FILTER (WHERE order_total IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'currency' AS column_name, count(*) FILTER (WHERE currency IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'shipping_street' AS column_name, count(*) FILTER (WHERE shipping_street IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'shipping_city' AS column_name, count(*) FILTER (WHERE shipping_city IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'shipping_state' AS column_name, count(*) FILTER (WHERE shipping_state IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'shipping_zip_code' AS column_name, count(*) FILTER (WHERE shipping_zip_code IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'shipping_country' AS column_name, count(*) FILTER (WHERE shipping_country IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'shipping_method' AS column_name, count(*) FILTER (WHERE shipping_method IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'promo_code' AS column_name, count(*) FILTER (WHERE promo_code IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'channel' AS column_name, count(*) FILTER (WHERE channel IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'event_time' AS column_name, count(*) FILTER (WHERE event_time IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'unit_price' AS column_name, count(*) FILTER (WHERE unit_price IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'quantity' AS column_name, count(*) FILTER (WHERE quantity IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'discount' AS column_name, count(*) FILTER (WHERE discount IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_orders' AS table_name, 'line_total' AS column_name, count(*) FILTER (WHERE line_total IS NULL) AS null_rows FROM silver_orders
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'payment_id' AS column_name, count(*) FILTER (WHERE payment_id IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'payment_method' AS column_name, count(*) FILTER (WHERE payment_method IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'payment_status' AS column_name, count(*) FILTER (WHERE payment_status IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'currency' AS column_name, count(*) FILTER (WHERE currency IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'gateway' AS column_name, count(*) FILTER (WHERE gateway IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'gateway_response' AS column_name, count(*) FILTER (WHERE gateway_response IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'card_last_four' AS column_name, count(*) FILTER (WHERE card_last_four IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'billing_street' AS column_name, count(*) FILTER (WHERE billing_street IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'billing_city' AS column_name, count(*) FILTER (WHERE billing_city IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'billing_state' AS column_name, count(*) FILTER (WHERE billing_state IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'billing_zip_code' AS column_name, count(*) FILTER (WHERE billing_zip_code IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'billing_country' AS column_name, count(*) FILTER (WHERE billing_country IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'failure_reason' AS column_name, count(*) FILTER (WHERE failure_reason IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'processing_time_ms' AS column_name, count(*) FILTER (WHERE processing_time_ms IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_payments' AS table_name, 'event_time' AS column_name, count(*) FILTER (WHERE event_time IS NULL) AS null_rows FROM silver_payments
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'full_name' AS column_name, count(*) FILTER (WHERE full_name IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'phone' AS column_name, count(*) FILTER (WHERE phone IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'date_of_birth' AS column_name, count(*) FILTER (WHERE date_of_birth IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'address_street' AS column_name, count(*) FILTER (WHERE address_street IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'address_city' AS column_name, count(*) FILTER (WHERE address_city IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'address_state' AS column_name, count(*) FILTER (WHERE address_state IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'address_zip_code' AS column_name, count(*) FILTER (WHERE address_zip_code IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'address_country' AS column_name, count(*) FILTER (WHERE address_country IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'segment' AS column_name, count(*) FILTER (WHERE segment IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'signup_date' AS column_name, count(*) FILTER (WHERE signup_date IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'is_active' AS column_name, count(*) FILTER (WHERE is_active IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_customers' AS table_name, 'event_time' AS column_name, count(*) FILTER (WHERE event_time IS NULL) AS null_rows FROM silver_customers
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'inventory_id' AS column_name, count(*) FILTER (WHERE inventory_id IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'product_id' AS column_name, count(*) FILTER (WHERE product_id IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'product_name' AS column_name, count(*) FILTER (WHERE product_name IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'category' AS column_name, count(*) FILTER (WHERE category IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'sku' AS column_name, count(*) FILTER (WHERE sku IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'warehouse_id' AS column_name, count(*) FILTER (WHERE warehouse_id IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'warehouse_location' AS column_name, count(*) FILTER (WHERE warehouse_location IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'quantity_on_hand' AS column_name, count(*) FILTER (WHERE quantity_on_hand IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'quantity_reserved' AS column_name, count(*) FILTER (WHERE quantity_reserved IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'quantity_available' AS column_name, count(*) FILTER (WHERE quantity_available IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'reorder_point' AS column_name, count(*) FILTER (WHERE reorder_point IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'reorder_quantity' AS column_name, count(*) FILTER (WHERE reorder_quantity IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'unit_cost' AS column_name, count(*) FILTER (WHERE unit_cost IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'is_low_stock' AS column_name, count(*) FILTER (WHERE is_low_stock IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'last_restock_date' AS column_name, count(*) FILTER (WHERE last_restock_date IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'supplier_id' AS column_name, count(*) FILTER (WHERE supplier_id IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'is_active' AS column_name, count(*) FILTER (WHERE is_active IS NULL) AS null_rows FROM silver_inventory
    UNION ALL
    SELECT 'silver_inventory' AS table_name, 'event_time' AS column_name, count(*) FILTER (WHERE event_time IS NULL) AS null_rows FROM silver_inventory
)
SELECT table_name, column_name, null_rows, null_rows = 0 AS passed FROM n
