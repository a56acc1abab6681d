-- profile_domains: reference result in DuckDB SQL over the warehouse layers.
SELECT DISTINCT 'crm_cust_info' AS source, 'cst_gndr' AS column_name, cst_gndr AS value FROM b_crm_cust_info
UNION
SELECT DISTINCT 'crm_cust_info' AS source, 'cst_marital_status' AS column_name, cst_marital_status AS value FROM b_crm_cust_info
UNION
SELECT DISTINCT 'crm_prd_info' AS source, 'prd_line' AS column_name, prd_line AS value FROM b_crm_prd_info
UNION
SELECT DISTINCT 'erp_loc_a101' AS source, 'cntry' AS column_name, cntry AS value FROM b_erp_loc_a101
UNION
SELECT DISTINCT 'erp_px_cat_g1v2' AS source, 'cat' AS column_name, cat AS value FROM b_erp_px_cat_g1v2
UNION
SELECT DISTINCT 'erp_px_cat_g1v2' AS source, 'subcat' AS column_name, subcat AS value FROM b_erp_px_cat_g1v2
UNION
SELECT DISTINCT 'erp_px_cat_g1v2' AS source, 'maintenance' AS column_name, maintenance AS value FROM b_erp_px_cat_g1v2
