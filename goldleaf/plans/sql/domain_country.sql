-- domain_country: reference result in DuckDB SQL over the warehouse layers.
SELECT cntry FROM (SELECT DISTINCT cntry FROM silver_locations) d ORDER BY cntry NULLS LAST
