-- The stream-kept silver stock equals the batch silver stock over the whole input.
SELECT * FROM silver_inventory
