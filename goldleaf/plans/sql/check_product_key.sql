-- check_product_key: reference result in DuckDB SQL over the warehouse layers.
SELECT product_key, count(*) AS duplicate_count FROM dim_products GROUP BY product_key HAVING count(*) > 1
