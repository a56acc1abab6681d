-- profile_date_order: reference result in DuckDB SQL over the warehouse layers.
SELECT 'crm_prd_info' AS source, CAST(prd_id AS VARCHAR) AS record_id, 'end before start' AS problem
FROM b_crm_prd_info WHERE prd_end_dt < prd_start_dt
UNION ALL
SELECT 'crm_sales_details', sls_ord_num, 'order after ship' FROM b_crm_sales_details WHERE sls_order_dt > sls_ship_dt
UNION ALL
SELECT 'crm_sales_details', sls_ord_num, 'order after due' FROM b_crm_sales_details WHERE sls_order_dt > sls_due_dt
