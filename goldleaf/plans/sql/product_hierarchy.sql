-- product_hierarchy: reference result in DuckDB SQL over the warehouse layers.
SELECT DISTINCT category, subcategory, product_name FROM dim_products
ORDER BY category NULLS LAST, subcategory NULLS LAST, product_name NULLS LAST
