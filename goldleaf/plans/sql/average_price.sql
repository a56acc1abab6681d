-- average_price: reference result in DuckDB SQL over the warehouse layers.
SELECT CAST(avg(price) AS DOUBLE) AS avg_price FROM fact_sales
