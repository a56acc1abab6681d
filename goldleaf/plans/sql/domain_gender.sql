-- domain_gender: reference result in DuckDB SQL over the warehouse layers.
SELECT DISTINCT gen FROM silver_demographics
