-- Top ten products by summed line totals over compat fact rows; ties by product_id then name.
WITH p AS (
    SELECT product_id, product_name, category, sum(quantity) AS units, sum(line_total) AS revenue
    FROM fct_orders GROUP BY 1, 2, 3
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id, product_name) AS integer) AS rank, product_id, product_name, category, units, revenue
FROM p ORDER BY revenue DESC, product_id, product_name LIMIT 10
