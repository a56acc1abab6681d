-- profile_keys: reference result in DuckDB SQL over the warehouse layers.
SELECT 'crm_cust_info' AS source, CAST(cst_id AS BIGINT) AS id, count(*) AS row_count
FROM b_crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
UNION ALL
SELECT 'crm_prd_info', CAST(prd_id AS BIGINT), count(*)
FROM b_crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
