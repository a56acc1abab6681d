-- customer_age_range: reference result in DuckDB SQL over the warehouse layers.
SELECT oldest_birthdate, CAST(date_part('year', age(DATE '2025-01-01', oldest_birthdate)) AS INTEGER) AS oldest_age,
       youngest_birthdate, CAST(date_part('year', age(DATE '2025-01-01', youngest_birthdate)) AS INTEGER) AS youngest_age
FROM (SELECT min(birthdate) AS oldest_birthdate, max(birthdate) AS youngest_birthdate FROM dim_customers) r
