-- order_fulfilment_days: reference result in DuckDB SQL over the warehouse layers.
WITH per_day AS (
    SELECT CAST(year(order_date) AS INTEGER) AS order_year,
           CAST(shipping_date - order_date AS INTEGER) AS days_to_ship,
           count(*) AS lines
    FROM fact_sales WHERE order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT order_year, days_to_ship, lines,
       CAST(lines AS DOUBLE) / sum(lines) OVER (PARTITION BY order_year) AS share_of_year
FROM per_day ORDER BY order_year, days_to_ship NULLS LAST
