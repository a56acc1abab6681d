-- check_product_spaces: reference result in DuckDB SQL over the warehouse layers.
SELECT prd_nm FROM silver_products WHERE prd_nm <> trim(prd_nm)
