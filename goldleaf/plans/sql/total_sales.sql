-- total_sales: reference result in DuckDB SQL over the warehouse layers.
SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales
