-- sales_by_country_month: reference result in DuckDB SQL over the warehouse layers.
SELECT c.country, CAST(year(f.order_date) AS INTEGER) AS order_year, CAST(month(f.order_date) AS INTEGER) AS order_month,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, count(DISTINCT f.customer_key) AS total_customers,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY 1 NULLS LAST, 2, 3
