-- preview_validity: reference result in DuckDB SQL over the warehouse layers.
SELECT CAST(b.prd_id AS BIGINT) AS prd_id, b.prd_key, CAST(b.prd_start_dt AS DATE) AS prd_start_dt, s.prd_end_dt
FROM b_crm_prd_info b JOIN silver_products s ON CAST(b.prd_id AS BIGINT) = s.prd_id
