-- preview_sales_repair: reference result in DuckDB SQL over the warehouse layers.
SELECT DISTINCT sls_sales AS old_sls_sales, sls_quantity, sls_price AS old_sls_price,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                      OR (sls_price IS NOT NULL AND sls_sales <> sls_quantity * abs(sls_price))
                 THEN sls_quantity * abs(sls_price) ELSE sls_sales END AS INTEGER) AS sls_sales,
       CAST(CASE WHEN sls_price > 0 THEN sls_price WHEN sls_quantity = 0 THEN NULL
                 ELSE sls_sales // sls_quantity END AS INTEGER) AS sls_price
FROM b_crm_sales_details
WHERE sls_sales <> sls_quantity * sls_price OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
