-- profile_cost: reference result in DuckDB SQL over the warehouse layers.
SELECT CAST(prd_id AS BIGINT) AS prd_id, prd_cost FROM b_crm_prd_info WHERE prd_cost IS NULL OR prd_cost <= 0
