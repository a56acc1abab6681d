-- cohort_retention: reference result in DuckDB SQL over the warehouse layers.
WITH active AS (
    SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS active_month
    FROM fact_sales WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
), firsts AS (
    SELECT customer_key, min(active_month) AS cohort_month FROM active GROUP BY customer_key
), counted AS (
    SELECT fi.cohort_month, CAST(date_diff('month', fi.cohort_month, a.active_month) AS INTEGER) AS months_since,
           count(*) AS active_customers
    FROM active a JOIN firsts fi ON a.customer_key = fi.customer_key
    GROUP BY 1, 2
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY cohort_month
)
SELECT c.cohort_month, c.months_since, c.active_customers, s.cohort_size,
       CAST(c.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM counted c JOIN sizes s ON c.cohort_month = s.cohort_month
ORDER BY 1, 2
