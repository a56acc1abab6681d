-- ranked_products: reference result in DuckDB SQL over the warehouse layers.
WITH by_name AS (
    SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY p.product_name
)
SELECT product_name, total_revenue, rank_products FROM (
    SELECT product_name, total_revenue,
           CAST(rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER) AS rank_products
    FROM by_name
) ranked WHERE rank_products <= 5 ORDER BY rank_products, product_name NULLS LAST
