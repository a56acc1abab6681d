-- buying_customer_count: reference result in DuckDB SQL over the warehouse layers.
SELECT count(DISTINCT customer_key) AS total_customers FROM fact_sales
