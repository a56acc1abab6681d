-- category_share: reference result in DuckDB SQL over the warehouse layers.
WITH by_category AS (
    SELECT p.category, sum(f.sales_amount) AS total_sales
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY p.category
), with_total AS (
    SELECT category, total_sales, sum(total_sales) OVER () AS overall_sales FROM by_category
)
SELECT category, CAST(total_sales AS BIGINT) AS total_sales, CAST(overall_sales AS BIGINT) AS overall_sales,
       CAST(sign(total_sales) * ((2 * 10000 * abs(total_sales) + overall_sales) // (2 * overall_sales)) AS DOUBLE) / 100
           AS percentage_of_total
FROM with_total ORDER BY total_sales DESC NULLS FIRST
