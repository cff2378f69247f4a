-- Searches and distinct visitors per cleaned search term.
WITH e AS (
    SELECT DISTINCT ON (event_id) event_id, coalesce(customer_id, anonymous_id) AS visitor_id, search_query
    FROM click_events WHERE lower(trim(event_type, ' ')) = 'search'
), t AS (
    SELECT DISTINCT event_id, visitor_id, lower(trim(term, ' ')) AS term
    FROM (SELECT event_id, visitor_id, unnest(search_query) AS term FROM e)
    WHERE term IS NOT NULL AND lower(trim(term, ' ')) <> ''
)
SELECT term, count(*) AS searches, count(DISTINCT visitor_id) AS visitors FROM t GROUP BY term
