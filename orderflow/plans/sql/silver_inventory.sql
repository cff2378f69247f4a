-- Silver inventory: current row per (product_id, warehouse_id), DuckDB dialect.
WITH i AS (
    SELECT DISTINCT
        inventory_id, product_id, product_name, category, sku, warehouse_id,
        trim(warehouse_location, ' ') AS warehouse_location,
        try_cast(quantity_on_hand AS integer) AS quantity_on_hand,
        try_cast(quantity_reserved AS integer) AS quantity_reserved,
        try_cast(quantity_on_hand AS integer) - coalesce(try_cast(quantity_reserved AS integer), 0) AS quantity_available,
        try_cast(reorder_point AS integer) AS reorder_point,
        try_cast(reorder_quantity AS integer) AS reorder_quantity,
        try_cast(cast(unit_cost AS varchar) AS decimal(10,2)) AS unit_cost,
        coalesce(try_cast(quantity_on_hand AS integer) <= try_cast(reorder_point AS integer), false) AS is_low_stock,
        last_restock_date, supplier_id, is_active,
        CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
             THEN timezone('UTC', try_cast(event_time AS timestamptz)) END AS event_time
    FROM inventory_events
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND quantity_on_hand IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY event_time DESC NULLS LAST, inventory_id DESC) AS rn
    FROM i WHERE quantity_on_hand >= 0
)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
