-- check_product_cost: reference result in DuckDB SQL over the warehouse layers.
SELECT prd_cost FROM silver_products WHERE prd_cost < 0 OR prd_cost IS NULL
