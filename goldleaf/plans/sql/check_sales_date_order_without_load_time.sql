-- check_sales_date_order without its load-time column, which differs on every run.
SELECT * FROM silver_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
