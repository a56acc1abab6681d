-- least_active_customers: reference result in DuckDB SQL over the warehouse layers.
WITH per_customer AS (
    SELECT customer_key, count(DISTINCT order_number) AS total_orders FROM fact_sales GROUP BY customer_key
)
SELECT p.customer_key, c.first_name, c.last_name, p.total_orders
FROM per_customer p LEFT JOIN dim_customers c ON p.customer_key = c.customer_key
ORDER BY p.total_orders, p.customer_key NULLS LAST LIMIT 3
