-- Recomputed arithmetic of each distinct order event, in exact decimals, with mismatch flags.
WITH e AS (SELECT DISTINCT * FROM order_events), i AS (
    SELECT e.*, u.it FROM e LEFT JOIN LATERAL (SELECT unnest(coalesce(e.items, [])) AS it) u ON true
), l AS (
    SELECT order_id, event_time, items, item_count, shipping_cost, order_total, subtotal, tax, customer_id, status, currency,
           shipping_address, shipping_method, promo_code, channel,
           sum(coalesce(CAST(CAST(it.line_total AS varchar) AS decimal(30,6)), 0)) AS stated,
           count(it) FILTER (WHERE it.unit_price IS NULL OR it.quantity IS NULL OR it.discount IS NULL OR it.line_total IS NULL
               OR abs(CAST(CAST(it.line_total AS varchar) AS decimal(30,6))
                      - round(CAST(CAST(it.unit_price AS varchar) AS decimal(30,6)) * it.quantity * (1 - CAST(CAST(it.discount AS varchar) AS decimal(30,6))), 2)) > 0.01) AS bad_lines
    FROM i GROUP BY ALL
), x AS (
    SELECT *, round(stated, 2) AS sub_e FROM l
), y AS (
    SELECT *, round(sub_e + round(sub_e * 0.08, 2) + coalesce(CAST(CAST(shipping_cost AS varchar) AS decimal(30,6)), 0), 2) AS total_e FROM x
)
SELECT order_id, event_time, CAST(sub_e AS decimal(12,2)) AS expected_subtotal, CAST(total_e AS decimal(12,2)) AS expected_total,
       order_total, CAST(bad_lines AS integer) AS bad_lines,
       coalesce(abs(CAST(CAST(order_total AS varchar) AS decimal(30,6)) - total_e) > 0.01, true) AS total_mismatch,
       item_count IS DISTINCT FROM len(coalesce(items, [])) AS count_mismatch
FROM y
