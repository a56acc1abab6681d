-- order_line_count: reference result in DuckDB SQL over the warehouse layers.
SELECT count(order_number) AS total_orders FROM fact_sales
