-- run_silver_checks: reference result in DuckDB SQL over the warehouse layers.
SELECT 'check_customer_id' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed FROM (
    SELECT cst_id, count(*) AS row_count FROM silver_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
) check_customer_id
UNION ALL
SELECT 'check_customer_spaces' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed FROM (
    SELECT cst_key FROM silver_customers WHERE cst_key <> trim(cst_key)
) check_customer_spaces
UNION ALL
SELECT 'domain_marital' AS check_name, count(*) AS result_rows, CAST(NULL AS BOOLEAN) AS passed FROM (
    SELECT DISTINCT cst_marital_status FROM silver_customers
) domain_marital
UNION ALL
SELECT 'check_product_id' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed FROM (
    SELECT prd_id, count(*) AS row_count FROM silver_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
) check_product_id
UNION ALL
SELECT 'check_product_spaces' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed FROM (
    SELECT prd_nm FROM silver_products WHERE prd_nm <> trim(prd_nm)
) check_product_spaces
UNION ALL
SELECT 'check_product_cost' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed FROM (
    SELECT prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL
) check_product_cost
UNION ALL
SELECT 'domain_product_line' AS check_name, count(*) AS result_rows, CAST(NULL AS BOOLEAN) AS passed FROM (
    SELECT DISTINCT prd_line FROM silver_products
) domain_product_line
UNION ALL
SELECT 'check_validity_order' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed FROM (
    SELECT * FROM silver_products WHERE prd_end_dt < prd_start_dt
) check_validity_order
UNION ALL
SELECT 'check_int_dates' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed FROM (
    SELECT CAST(nullif(sls_due_dt, 0) AS INTEGER) AS sls_due_dt FROM b_crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101
) check_int_dates
UNION ALL
SELECT 'check_sales_date_order' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed FROM (
    SELECT * FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
) check_sales_date_order
UNION ALL
SELECT 'check_sales_identity' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed FROM (
    SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
WHERE sls_sales <> sls_quantity * sls_price OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
ORDER BY sls_sales NULLS LAST, sls_quantity NULLS LAST, sls_price NULLS LAST
) check_sales_identity
UNION ALL
SELECT 'check_birthdates' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed FROM (
    SELECT DISTINCT bdate FROM silver_demographics WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'
) check_birthdates
UNION ALL
SELECT 'domain_gender' AS check_name, count(*) AS result_rows, CAST(NULL AS BOOLEAN) AS passed FROM (
    SELECT DISTINCT gen FROM silver_demographics
) domain_gender
UNION ALL
SELECT 'domain_country' AS check_name, count(*) AS result_rows, CAST(NULL AS BOOLEAN) AS passed FROM (
    SELECT cntry FROM (SELECT DISTINCT cntry FROM silver_locations) d ORDER BY cntry NULLS LAST
) domain_country
UNION ALL
SELECT 'check_category_spaces' AS check_name, count(*) AS result_rows, count(*) = 0 AS passed FROM (
    SELECT * FROM silver_categories WHERE cat <> trim(cat) OR subcat <> trim(subcat) OR maintenance <> trim(maintenance)
) check_category_spaces
UNION ALL
SELECT 'domain_maintenance' AS check_name, count(*) AS result_rows, CAST(NULL AS BOOLEAN) AS passed FROM (
    SELECT DISTINCT maintenance FROM silver_categories
) domain_maintenance
