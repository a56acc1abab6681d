-- dim_customers: reference result in DuckDB SQL over the warehouse layers.
SELECT * FROM dim_customers
