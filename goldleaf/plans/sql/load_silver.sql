-- load_silver: reference result in DuckDB SQL over the warehouse layers.
SELECT 'silver_customers' AS table_name, count(*) AS rows_written FROM silver_customers
UNION ALL SELECT 'silver_products' AS table_name, count(*) AS rows_written FROM silver_products
UNION ALL SELECT 'silver_sales' AS table_name, count(*) AS rows_written FROM silver_sales
UNION ALL SELECT 'silver_locations' AS table_name, count(*) AS rows_written FROM silver_locations
UNION ALL SELECT 'silver_demographics' AS table_name, count(*) AS rows_written FROM silver_demographics
UNION ALL SELECT 'silver_categories' AS table_name, count(*) AS rows_written FROM silver_categories
