-- order_date_range: reference result in DuckDB SQL over the warehouse layers.
SELECT first_order_date, last_order_date,
       CAST((date_part('year', age(last_order_date, first_order_date)) * 12 + date_part('month', age(last_order_date, first_order_date))) AS INTEGER) AS order_range_months
FROM (SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date FROM fact_sales) r
