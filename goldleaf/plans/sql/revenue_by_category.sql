-- revenue_by_category: reference result in DuckDB SQL over the warehouse layers.
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.category
ORDER BY total_revenue DESC NULLS FIRST
