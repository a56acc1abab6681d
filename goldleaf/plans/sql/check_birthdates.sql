-- check_birthdates: reference result in DuckDB SQL over the warehouse layers.
SELECT DISTINCT bdate FROM silver_demographics WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'
