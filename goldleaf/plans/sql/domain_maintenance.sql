-- domain_maintenance: reference result in DuckDB SQL over the warehouse layers.
SELECT DISTINCT maintenance FROM silver_categories
