-- avg_cost_by_category: reference result in DuckDB SQL over the warehouse layers.
SELECT category, CAST(avg(cost) AS DOUBLE) AS avg_cost FROM dim_products GROUP BY category ORDER BY avg_cost DESC
