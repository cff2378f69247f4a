-- Every payment method and gateway pair ranked by amount; ties by method then gateway, NULLs last.
SELECT CAST(row_number() OVER (ORDER BY total_amount DESC NULLS LAST, payment_method NULLS LAST, gateway NULLS LAST) AS integer) AS rank,
       payment_method, gateway, total_transactions, total_amount, success_rate, failure_rate, avg_processing_time_ms
FROM gold_payment_summary
