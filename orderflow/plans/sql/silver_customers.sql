-- Silver profiles (compat): newest per customer by written event date, then instant, DuckDB dialect.
WITH c AS (
    SELECT DISTINCT
        customer_id,
        lower(trim(email, ' ')) AS email,
        trim(first_name, ' ') AS first_name,
        trim(last_name, ' ') AS last_name,
        trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name,
        phone, date_of_birth, gender,
        address.street AS address_street, address.city AS address_city, address.state AS address_state,
        address.zip_code AS address_zip_code, address.country AS address_country,
        coalesce(lower(trim(segment, ' ')), 'bronze') AS segment,
        CASE WHEN regexp_matches(signup_date, '^\d{4}-\d{2}-\d{2}$') THEN try_cast(signup_date AS date) END AS signup_date,
        is_active,
        CASE WHEN regexp_matches(event_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
             THEN timezone('UTC', try_cast(event_time AS timestamptz)) END AS instant,
        event_time AS text_time
    FROM customer_events
    WHERE customer_id IS NOT NULL AND email IS NOT NULL
), r AS (
    SELECT *, CASE WHEN instant IS NOT NULL THEN CAST(substr(text_time, 1, 10) AS date) END AS event_time
    FROM c
), k AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY event_time DESC NULLS LAST, instant DESC NULLS LAST) AS rn
    FROM r
)
SELECT * EXCLUDE (rn, instant, text_time) FROM k WHERE rn = 1
