-- domain_product_line: reference result in DuckDB SQL over the warehouse layers.
SELECT DISTINCT prd_line FROM silver_products
