-- bottom_products: reference result in DuckDB SQL over the warehouse layers.
WITH by_name AS (
    SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY p.product_name
)
SELECT product_name, total_revenue FROM by_name
ORDER BY total_revenue ASC NULLS LAST, product_name NULLS LAST LIMIT 5
