-- check_category_spaces without its load-time column, which differs on every run.
SELECT * FROM silver_categories WHERE cat <> trim(cat) OR subcat <> trim(subcat) OR maintenance <> trim(maintenance)
