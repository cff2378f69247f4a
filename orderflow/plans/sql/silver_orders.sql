-- Silver order lines (compat): newest line per (order_id, product_id), DuckDB dialect.
WITH h AS (
    SELECT
        order_id, customer_id,
        lower(trim(status, ' ')) AS status,
        try_cast(item_count AS integer) AS item_count,
        try_cast(cast(subtotal AS varchar) AS decimal(10,2)) AS subtotal,
        try_cast(cast(tax AS varchar) AS decimal(10,2)) AS tax,
        try_cast(cast(shipping_cost AS varchar) AS decimal(10,2)) AS shipping_cost,
        try_cast(cast(order_total AS varchar) AS decimal(10,2)) AS order_total,
        currency,
        shipping_address.street AS shipping_street, shipping_address.city AS shipping_city,
        shipping_address.state AS shipping_state, shipping_address.zip_code AS shipping_zip_code,
        shipping_address.country AS shipping_country,
        shipping_method, promo_code,
        lower(trim(channel, ' ')) AS channel,
        CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
             THEN timezone('UTC', try_cast(event_time AS timestamptz)) END AS event_time,
        items
    FROM order_events
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_total IS NOT NULL
), l AS (
    SELECT * EXCLUDE (items, it), it.product_id, it.product_name, it.category,
        try_cast(cast(it.unit_price AS varchar) AS decimal(10,2)) AS unit_price,
        try_cast(it.quantity AS integer) AS quantity,
        try_cast(cast(it.discount AS varchar) AS decimal(5,2)) AS discount,
        try_cast(cast(it.line_total AS varchar) AS decimal(10,2)) AS line_total
    FROM (SELECT *, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM h)
), r AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, product_id ORDER BY event_time DESC NULLS LAST, pos) AS rn
    FROM l WHERE order_total > 0 AND line_total > 0
)
SELECT * EXCLUDE (rn, pos) FROM r WHERE rn = 1
