-- total_quantity: reference result in DuckDB SQL over the warehouse layers.
SELECT CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact_sales
