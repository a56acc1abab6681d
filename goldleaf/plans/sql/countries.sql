-- countries: reference result in DuckDB SQL over the warehouse layers.
SELECT country FROM (SELECT DISTINCT country FROM dim_customers) d ORDER BY country NULLS LAST
