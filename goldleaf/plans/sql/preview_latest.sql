-- preview_latest: reference result in DuckDB SQL over the warehouse layers.
SELECT CAST(cst_id AS BIGINT) AS cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       cst_create_date, CAST(1 AS INTEGER) AS flag_last
FROM (
    SELECT *, row_number() OVER (
               PARTITION BY cst_id
               ORDER BY cst_create_date DESC NULLS FIRST, cst_key NULLS LAST, cst_firstname NULLS LAST,
                        cst_lastname NULLS LAST, cst_marital_status NULLS LAST, cst_gndr NULLS LAST) AS position
    FROM b_crm_cust_info
) ranked WHERE position = 1
