-- gender_resolution: reference result in DuckDB SQL over the warehouse layers.
SELECT DISTINCT cst_gndr, gen,
       CASE WHEN cst_gndr = 'N/A' THEN coalesce(gen, 'N/A') ELSE cst_gndr END AS gender
FROM customer_join
