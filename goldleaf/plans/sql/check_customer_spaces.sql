-- check_customer_spaces: reference result in DuckDB SQL over the warehouse layers.
SELECT cst_key FROM silver_customers WHERE cst_key <> trim(cst_key)
