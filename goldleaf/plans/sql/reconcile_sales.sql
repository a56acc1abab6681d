-- reconcile_sales: reference result in DuckDB SQL over the warehouse layers.
WITH raw AS (
    SELECT year(day)::INTEGER AS order_year, count(*) AS lines, coalesce(sum(sls_sales), 0)::BIGINT AS amount
    FROM b_crm_sales_details LEFT JOIN days ON number = sls_order_dt GROUP BY 1
), clean AS (
    SELECT year(sls_order_dt)::INTEGER AS order_year, count(*) AS lines, coalesce(sum(sls_sales), 0)::BIGINT AS amount
    FROM silver_sales GROUP BY 1
), linked AS (
    SELECT year(order_date)::INTEGER AS order_year, count(*) AS lines, coalesce(sum(sales_amount), 0)::BIGINT AS amount,
           count(*) - count(product_key) AS no_product, count(*) - count(customer_key) AS no_customer
    FROM fact_sales GROUP BY 1
)
SELECT r.order_year, r.lines AS bronze_lines, s.lines AS silver_lines, g.lines AS gold_lines, r.amount AS bronze_amount,
       s.amount AS silver_amount, g.amount AS gold_amount, s.amount - r.amount AS repair_change,
       g.amount - s.amount AS join_change, g.no_product AS lines_without_product, g.no_customer AS lines_without_customer
FROM raw r
JOIN clean s ON s.order_year IS NOT DISTINCT FROM r.order_year
JOIN linked g ON g.order_year IS NOT DISTINCT FROM r.order_year
ORDER BY r.order_year NULLS LAST
