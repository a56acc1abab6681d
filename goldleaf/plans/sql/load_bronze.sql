-- load_bronze: reference result in DuckDB SQL over the warehouse layers.
SELECT 'crm_cust_info' AS table_name, count(*) AS rows_loaded FROM b_crm_cust_info
UNION ALL SELECT 'crm_prd_info' AS table_name, count(*) AS rows_loaded FROM b_crm_prd_info
UNION ALL SELECT 'crm_sales_details' AS table_name, count(*) AS rows_loaded FROM b_crm_sales_details
UNION ALL SELECT 'erp_loc_a101' AS table_name, count(*) AS rows_loaded FROM b_erp_loc_a101
UNION ALL SELECT 'erp_cust_az12' AS table_name, count(*) AS rows_loaded FROM b_erp_cust_az12
UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, count(*) AS rows_loaded FROM b_erp_px_cat_g1v2
