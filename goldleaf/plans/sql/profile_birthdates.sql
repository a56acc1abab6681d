-- profile_birthdates: reference result in DuckDB SQL over the warehouse layers.
SELECT CASE WHEN starts_with(cid, 'NAS') THEN substr(cid, 4) ELSE cid END AS cid, bdate, gen
FROM b_erp_cust_az12 WHERE bdate < DATE '1925-01-01' OR bdate > DATE '2025-01-01'
