-- margin_by_category: reference result in DuckDB SQL over the warehouse layers.
WITH lines AS (
    SELECT year(s.sls_order_dt)::INTEGER AS order_year, c.cat AS category, coalesce(s.sls_sales, 0) AS sales,
           p.prd_key IS NOT NULL AS costed,
           if(s.sls_sales IS NULL, 0, coalesce(s.sls_quantity::BIGINT * p.prd_cost, 0)) AS cost
    FROM silver_sales s
    LEFT JOIN silver_products p ON p.prd_key = s.sls_prd_key
        AND s.sls_order_dt BETWEEN p.prd_start_dt AND coalesce(p.prd_end_dt, s.sls_order_dt)
    LEFT JOIN silver_categories c ON c.id = p.cat_id
    WHERE s.sls_order_dt IS NOT NULL
)
SELECT order_year, category, sum(sales)::BIGINT AS total_sales, sum(if(costed, sales, 0))::BIGINT AS costed_sales,
       sum(cost)::BIGINT AS total_cost, (sum(if(costed, sales, 0)) - sum(cost))::BIGINT AS gross_margin
FROM lines GROUP BY ALL ORDER BY order_year, category NULLS LAST
