-- stream_monthly_sales: reference result in DuckDB SQL over the warehouse layers.
SELECT CAST(year(sls_order_dt) AS INTEGER) AS order_year, CAST(month(sls_order_dt) AS INTEGER) AS order_month,
       CAST(sum(sls_sales) AS BIGINT) AS total_sales, count(DISTINCT sls_cust_id) AS total_customers,
       CAST(sum(sls_quantity) AS BIGINT) AS total_quantity
FROM silver_sales WHERE sls_order_dt IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
