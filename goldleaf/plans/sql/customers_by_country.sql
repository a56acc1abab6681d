-- customers_by_country: reference result in DuckDB SQL over the warehouse layers.
SELECT country, count(*) AS total_customers FROM dim_customers GROUP BY country ORDER BY total_customers DESC
