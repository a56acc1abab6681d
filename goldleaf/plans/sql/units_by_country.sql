-- units_by_country: reference result in DuckDB SQL over the warehouse layers.
SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_sold_items
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country ORDER BY total_sold_items DESC
