-- customer_count: reference result in DuckDB SQL over the warehouse layers.
SELECT count(*) AS total_customers FROM dim_customers
