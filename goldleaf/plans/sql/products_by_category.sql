-- products_by_category: reference result in DuckDB SQL over the warehouse layers.
SELECT category, count(*) AS total_products FROM dim_products GROUP BY category ORDER BY total_products DESC
