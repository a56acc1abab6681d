-- due_date_adherence: reference result in DuckDB SQL over the warehouse layers.
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       count(*) AS lines,
       count(*) FILTER (WHERE shipping_date > due_date) AS shipped_late,
       CAST(count(*) FILTER (WHERE shipping_date > due_date) AS DOUBLE) / count(*) AS late_share,
       CAST(avg(shipping_date - due_date) FILTER (WHERE shipping_date > due_date) AS DOUBLE) AS avg_days_late,
       CAST(max(shipping_date - due_date) FILTER (WHERE shipping_date > due_date) AS INTEGER) AS max_days_late
FROM fact_sales
WHERE order_date IS NOT NULL
GROUP BY 1
ORDER BY 1
