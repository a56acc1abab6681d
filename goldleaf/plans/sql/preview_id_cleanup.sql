-- preview_id_cleanup: reference result in DuckDB SQL over the warehouse layers.
SELECT 'erp_cust_az12' AS source, cid AS raw_cid,
       CASE WHEN starts_with(cid, 'NAS') THEN substr(cid, 4) ELSE cid END AS cid
FROM b_erp_cust_az12
UNION ALL
SELECT 'erp_loc_a101', cid, replace(cid, '-', '') FROM b_erp_loc_a101
