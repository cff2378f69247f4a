-- One typed row per click event with cleaned type, terms, measures and UTC instant.
WITH e AS (SELECT DISTINCT ON (event_id) * FROM click_events)
SELECT event_id, session_id, coalesce(customer_id, anonymous_id) AS visitor_id, customer_id, anonymous_id,
       lower(trim(event_type, ' ')) AS event_type,
       coalesce(lower(trim(event_type, ' ')) IN ('page_view', 'product_view', 'add_to_cart', 'remove_from_cart', 'wishlist_add',
                 'search', 'checkout_start', 'checkout_complete', 'button_click', 'scroll'), false) AS is_known_type,
       page_type, product_id,
       CASE WHEN search_query IS NOT NULL THEN
           list_filter(list_transform(search_query, lambda t: lower(trim(t, ' '))), lambda t: t IS NOT NULL AND t <> '') END AS search_terms,
       device_type, utm_source,
       CASE WHEN time_on_page_sec >= 0 THEN CAST(time_on_page_sec AS integer) END AS time_on_page_sec,
       CASE WHEN scroll_depth_pct BETWEEN 0 AND 100 THEN CAST(scroll_depth_pct AS integer) END AS scroll_depth_pct,
       CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
            THEN timezone('UTC', try_cast(event_time AS timestamptz)) END AS event_ts
FROM e
