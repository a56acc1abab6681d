-- Monthly sales per product name, next to the name's mean month and its last month with sales.
WITH months AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, product_name,
           CAST(sum(sales_amount) AS BIGINT) AS current_sales
    FROM fact_sales LEFT JOIN dim_products USING (product_key)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, avg(current_sales) OVER name AS avg_sales, lag(current_sales) OVER (name ORDER BY order_month) AS pm_sales
    FROM months WINDOW name AS (PARTITION BY product_name)
)
SELECT order_month, product_name, current_sales, avg_sales, current_sales - avg_sales AS diff_avg,
       CASE sign(current_sales - avg_sales) WHEN 1 THEN 'Above Avg' WHEN -1 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
       pm_sales, current_sales - pm_sales AS diff_pm,
       CASE sign(current_sales - pm_sales) WHEN 1 THEN 'Increase' WHEN -1 THEN 'Decrease' ELSE 'No Change' END AS pm_change
FROM compared
ORDER BY product_name NULLS LAST, order_month
