-- check_orphans: reference result in DuckDB SQL over the warehouse layers.
SELECT f.order_number, f.product_key, f.customer_key, f.order_date, f.shipping_date, f.due_date,
       f.sales_amount, f.quantity, f.price,
       c.customer_id, c.customer_number, c.first_name, c.last_name, c.country, c.marital_status, c.gender,
       c.birthdate, c.create_date,
       p.product_id, p.product_number, p.product_name, p.category_id, p.category, p.subcategory, p.maintenance,
       p.cost, p.product_line, p.start_date
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE c.customer_key IS NULL OR p.product_key IS NULL
