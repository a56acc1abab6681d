-- sales_by_month_label: reference result in DuckDB SQL over the warehouse layers.
SELECT strftime(order_date, '%Y-%m') AS order_date,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(DISTINCT customer_key) AS total_customers,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
