-- Staging view of compat silver profiles with short address names.
SELECT customer_id, full_name, first_name, last_name, email, phone, gender, segment, is_active,
       address_city AS city, address_country AS country, address_state AS state, signup_date, date_of_birth
FROM silver_customers WHERE customer_id IS NOT NULL
