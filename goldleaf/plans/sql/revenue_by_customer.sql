-- revenue_by_customer: reference result in DuckDB SQL over the warehouse layers.
SELECT f.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY f.customer_key, c.first_name, c.last_name
ORDER BY total_revenue DESC NULLS FIRST
