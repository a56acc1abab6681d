-- order_count: reference result in DuckDB SQL over the warehouse layers.
SELECT count(DISTINCT order_number) AS total_orders FROM fact_sales
