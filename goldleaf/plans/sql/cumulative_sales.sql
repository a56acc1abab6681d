-- cumulative_sales: reference result in DuckDB SQL over the warehouse layers.
WITH yearly AS (
    SELECT CAST(date_trunc('year', order_date) AS DATE) AS order_date, sum(sales_amount) AS total_sales,
           avg(price) AS avg_price
    FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT order_date, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(sum(total_sales) OVER (ORDER BY order_date) AS BIGINT) AS running_total_sales,
       CAST(avg(avg_price) OVER (ORDER BY order_date) AS DOUBLE) AS moving_average_price
FROM yearly ORDER BY order_date
