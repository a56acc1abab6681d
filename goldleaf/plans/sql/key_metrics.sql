-- key_metrics: reference result in DuckDB SQL over the warehouse layers.
SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS DOUBLE) AS measure_value FROM fact_sales
UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS DOUBLE) FROM fact_sales
UNION ALL SELECT 'Average Price', CAST(avg(price) AS DOUBLE) FROM fact_sales
UNION ALL SELECT 'Total Orders', CAST(count(DISTINCT order_number) AS DOUBLE) FROM fact_sales
UNION ALL SELECT 'Total Products', CAST(count(DISTINCT product_name) AS DOUBLE) FROM dim_products
UNION ALL SELECT 'Total Customers', CAST(count(*) AS DOUBLE) FROM dim_customers
