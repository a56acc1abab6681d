-- check_customer_id: reference result in DuckDB SQL over the warehouse layers.
SELECT cst_id, count(*) AS row_count FROM silver_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
