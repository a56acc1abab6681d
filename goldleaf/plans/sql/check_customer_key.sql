-- check_customer_key: reference result in DuckDB SQL over the warehouse layers.
SELECT customer_key, count(*) AS duplicate_count FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
