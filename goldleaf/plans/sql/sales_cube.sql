-- sales_cube: reference result in DuckDB SQL over the warehouse layers.
WITH lines AS (
    SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, c.country, p.category, f.*
    FROM fact_sales f
    LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
    LEFT JOIN dim_products p ON f.product_key = p.product_key
)
SELECT order_year, country, category,
       grouping(order_year) = 1 AS all_years, grouping(country) = 1 AS all_countries, grouping(category) = 1 AS all_categories,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers
FROM lines GROUP BY CUBE (order_year, country, category)
