-- check_product_id: reference result in DuckDB SQL over the warehouse layers.
SELECT prd_id, count(*) AS row_count FROM silver_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
