-- product_cost_bands: reference result in DuckDB SQL over the warehouse layers.
SELECT cost_range, count(*) AS total_products FROM (
    SELECT CASE WHEN cost < 100 THEN 'Below 100'
                WHEN cost BETWEEN 100 AND 500 THEN '100-500'
                WHEN cost BETWEEN 501 AND 1000 THEN '500-1000'
                ELSE 'Above 1000' END AS cost_range
    FROM dim_products
) banded GROUP BY cost_range ORDER BY total_products DESC
