-- gender_conflicts: reference result in DuckDB SQL over the warehouse layers.
SELECT DISTINCT cst_gndr, gen FROM customer_join
