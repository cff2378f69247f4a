-- Live daily revenue equals the corrected gold daily revenue over the whole input.
SELECT * FROM gold_daily_revenue_corrected
