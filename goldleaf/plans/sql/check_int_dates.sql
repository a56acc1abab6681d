-- check_int_dates: reference result in DuckDB SQL over the warehouse layers.
SELECT CAST(nullif(sls_due_dt, 0) AS INTEGER) AS sls_due_dt FROM b_crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101
