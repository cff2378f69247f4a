-- The stream-kept silver order lines equal the corrected silver lines over the whole input.
SELECT * FROM silver_orders_corrected
