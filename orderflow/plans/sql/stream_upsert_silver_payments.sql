-- The stream-kept silver payments equal the batch silver payments over the whole input.
SELECT * FROM silver_payments
