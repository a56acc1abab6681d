-- refresh_warehouse: reference result in DuckDB SQL over the warehouse layers.
SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, count(*) AS rows_written FROM b_crm_cust_info
UNION ALL SELECT 'bronze', 'crm_prd_info', count(*) FROM b_crm_prd_info
UNION ALL SELECT 'bronze', 'crm_sales_details', count(*) FROM b_crm_sales_details
UNION ALL SELECT 'bronze', 'erp_loc_a101', count(*) FROM b_erp_loc_a101
UNION ALL SELECT 'bronze', 'erp_cust_az12', count(*) FROM b_erp_cust_az12
UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', count(*) FROM b_erp_px_cat_g1v2
UNION ALL SELECT 'silver', 'silver_customers', count(*) FROM silver_customers
UNION ALL SELECT 'silver', 'silver_products', count(*) FROM silver_products
UNION ALL SELECT 'silver', 'silver_sales', count(*) FROM silver_sales
UNION ALL SELECT 'silver', 'silver_locations', count(*) FROM silver_locations
UNION ALL SELECT 'silver', 'silver_demographics', count(*) FROM silver_demographics
UNION ALL SELECT 'silver', 'silver_categories', count(*) FROM silver_categories
UNION ALL SELECT 'gold', 'dim_customers', count(*) FROM dim_customers
UNION ALL SELECT 'gold', 'dim_products', count(*) FROM dim_products
UNION ALL SELECT 'gold', 'fact_sales', count(*) FROM fact_sales
