-- The stream-kept silver profiles equal the corrected silver profiles over the whole input.
SELECT * FROM silver_customers_corrected
