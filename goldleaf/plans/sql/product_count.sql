-- product_count: reference result in DuckDB SQL over the warehouse layers.
SELECT count(product_name) AS total_products FROM dim_products
