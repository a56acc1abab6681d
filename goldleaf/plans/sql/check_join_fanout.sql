-- check_join_fanout: reference result in DuckDB SQL over the warehouse layers.
SELECT cst_key, count(*) AS row_count FROM customer_join GROUP BY cst_key HAVING count(*) > 1
