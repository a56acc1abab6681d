-- build_star_schema: reference result in DuckDB SQL over the warehouse layers.
SELECT 'dim_customers' AS table_name, count(*) AS rows_written FROM dim_customers
UNION ALL SELECT 'dim_products' AS table_name, count(*) AS rows_written FROM dim_products
UNION ALL SELECT 'fact_sales' AS table_name, count(*) AS rows_written FROM fact_sales
