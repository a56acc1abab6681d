-- domain_marital: reference result in DuckDB SQL over the warehouse layers.
SELECT DISTINCT cst_marital_status FROM silver_customers
