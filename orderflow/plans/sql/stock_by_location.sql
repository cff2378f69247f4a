-- Stock visibility per warehouse location over silver_inventory.
SELECT warehouse_location, count(*) AS rows, count(DISTINCT product_id) AS products,
       sum(quantity_on_hand) AS on_hand, sum(quantity_available) AS available,
       count(*) FILTER (WHERE quantity_available <> 0 AND is_low_stock) AS low_stock,
       count(*) FILTER (WHERE quantity_available = 0) AS out_of_stock
FROM silver_inventory GROUP BY 1
