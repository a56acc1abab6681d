-- customers_by_gender: reference result in DuckDB SQL over the warehouse layers.
SELECT gender, count(*) AS total_customers FROM dim_customers GROUP BY gender ORDER BY total_customers DESC
