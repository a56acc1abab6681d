-- products_bought_together: reference result in DuckDB SQL over the warehouse layers.
WITH baskets AS (
    SELECT sls_ord_num AS o, list(DISTINCT sls_prd_key) AS products
    FROM b_crm_sales_details WHERE sls_ord_num IS NOT NULL GROUP BY 1
), items AS (
    SELECT o, products, unnest(products) AS p FROM baskets
), sold AS (
    SELECT p, count(*) AS n FROM items GROUP BY p
), pairs AS (
    SELECT p AS product_a, unnest(list_filter(products, lambda x: x > p)) AS product_b FROM items
)
SELECT product_a, product_b, count(*) AS orders_together, a.n AS orders_a, b.n AS orders_b,
       count(*)::DOUBLE * (SELECT count(*) FROM baskets) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN sold a ON a.p = product_a JOIN sold b ON b.p = product_b
GROUP BY product_a, product_b, a.n, b.n
