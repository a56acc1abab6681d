-- count_untrimmed: reference result in DuckDB SQL over the warehouse layers.
SELECT 'crm_cust_info' AS source, 'cst_firstname' AS column_name, count(*) FILTER (WHERE cst_firstname <> trim(cst_firstname)) AS untrimmed FROM b_crm_cust_info
UNION ALL SELECT 'crm_cust_info', 'cst_lastname', count(*) FILTER (WHERE cst_lastname <> trim(cst_lastname)) FROM b_crm_cust_info
UNION ALL SELECT 'crm_cust_info', 'cst_marital_status', count(*) FILTER (WHERE cst_marital_status <> trim(cst_marital_status)) FROM b_crm_cust_info
UNION ALL SELECT 'crm_cust_info', 'cst_gndr', count(*) FILTER (WHERE cst_gndr <> trim(cst_gndr)) FROM b_crm_cust_info
UNION ALL SELECT 'crm_prd_info', 'prd_nm', count(*) FILTER (WHERE prd_nm <> trim(prd_nm)) FROM b_crm_prd_info
UNION ALL SELECT 'crm_prd_info', 'prd_line', count(*) FILTER (WHERE prd_line <> trim(prd_line)) FROM b_crm_prd_info
