-- Views, cart adds, wishlist adds and view-to-cart rate per product.
WITH e AS (
    SELECT DISTINCT ON (event_id) event_id, product_id, lower(trim(event_type, ' ')) AS event_type
    FROM click_events WHERE product_id IS NOT NULL
), g AS (
    SELECT product_id, count(*) FILTER (WHERE event_type = 'product_view') AS views,
           count(*) FILTER (WHERE event_type = 'add_to_cart') AS cart_adds,
           count(*) FILTER (WHERE event_type = 'wishlist_add') AS wishlist_adds
    FROM e GROUP BY 1
)
SELECT *, CASE WHEN views > 0
               THEN CAST((2 * cart_adds * 10000 + views) // (2 * views) AS double) / 100 END AS view_to_cart_pct
FROM g
