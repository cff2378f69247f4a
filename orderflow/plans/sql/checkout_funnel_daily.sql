-- Sessions per UTC start date reaching each funnel step, and the completion rate.
SELECT CAST(session_start AS date) AS session_date, count(*) AS sessions,
       count(*) FILTER (WHERE product_views > 0) AS viewed, count(*) FILTER (WHERE cart_adds > 0) AS carted,
       count(*) FILTER (WHERE checkout_starts > 0) AS started, count(*) FILTER (WHERE checkouts > 0) AS completed,
       CAST((2 * count(*) FILTER (WHERE checkouts > 0) * 10000 + count(*)) // (2 * count(*)) AS double) / 100 AS completion_pct
FROM click_sessions GROUP BY 1
