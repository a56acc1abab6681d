-- check_validity_order without its load-time column, which differs on every run.
SELECT * FROM silver_products WHERE prd_end_dt < prd_start_dt
