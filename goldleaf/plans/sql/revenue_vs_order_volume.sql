-- revenue_vs_order_volume: reference result in DuckDB SQL over the warehouse layers.
WITH yearly AS (
    SELECT year(f.order_date)::INTEGER AS order_year, p.category, coalesce(sum(f.sales_amount), 0)::BIGINT AS total_sales,
           count(DISTINCT f.order_number) AS total_orders
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, total_sales / total_orders AS sales_per_order,
           row_number() OVER (PARTITION BY category ORDER BY order_year) AS n
    FROM yearly
)
SELECT y.order_year, y.category, y.total_sales, y.total_orders, y.sales_per_order,
       y.total_sales - b.total_sales AS sales_change,
       (y.total_orders - b.total_orders) * b.sales_per_order AS volume_effect,
       (y.sales_per_order - b.sales_per_order) * y.total_orders AS value_effect
FROM numbered y LEFT JOIN numbered b ON b.category IS NOT DISTINCT FROM y.category AND b.n = y.n - 1
ORDER BY y.category NULLS LAST, y.order_year
