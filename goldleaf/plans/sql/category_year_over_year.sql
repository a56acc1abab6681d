-- category_year_over_year: reference result in DuckDB SQL over the warehouse layers.
WITH yearly AS (
    SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.category,
           CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
    FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY 1, 2
), compared AS (
    SELECT order_year, category, current_sales,
           CAST(avg(current_sales) OVER (PARTITION BY category) AS DOUBLE) AS avg_sales,
           lag(current_sales) OVER (PARTITION BY category ORDER BY order_year) AS py_sales
    FROM yearly
)
SELECT order_year, category, current_sales, avg_sales,
       CAST(current_sales - avg_sales AS DOUBLE) AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg'
            WHEN current_sales - avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       py_sales,
       CAST(current_sales - py_sales AS BIGINT) AS diff_py,
       CASE WHEN current_sales - py_sales > 0 THEN 'Increase'
            WHEN current_sales - py_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS py_change
FROM compared ORDER BY category NULLS LAST, order_year
