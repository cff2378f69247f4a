-- Top ten products by compat gold revenue; ties by product_id then name.
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id, product_name) AS integer) AS rank,
       product_id, product_name, category, total_units_sold, total_revenue, avg_discount_pct
FROM gold_top_products ORDER BY total_revenue DESC, product_id, product_name LIMIT 10
