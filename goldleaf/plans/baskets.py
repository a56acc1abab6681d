"""Products that are bought together in larger sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.settings import scratch_path

SMALLEST_SET = 3


def _stored(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "goldleaf", "baskets")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _grown(held: DataFrame) -> DataFrame:
    """Each order's set with one more product; ``rest`` keeps the products that sort behind it."""
    return held.select("products", "rest", F.posexplode("rest").alias("at", "product")).select(
        F.concat("products", F.array("product")).alias("products"),
        F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"))


def frequent_baskets(raw_sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Sets of three or more products that at least ``min_orders`` orders hold completely.

    ``products`` is sorted, and ``orders_together`` counts the orders with
    all of them, whatever else they hold.  Lines without an order or product
    are left out, and a product counts once per order.

    Orders of fewer than three products cannot hold a set and go first.  Sets
    then grow by one product per round, from pairs on.  Only sets that are
    frequent grow further, since a larger set is never in more orders.
    """
    if min_orders < 1:
        raise ValueError("min_orders must be at least 1")
    lines = raw_sales.select("sls_ord_num", "sls_prd_key").where("sls_ord_num is not null and sls_prd_key is not null")
    orders = lines.groupBy("sls_ord_num").agg(F.sort_array(F.collect_set("sls_prd_key")).alias("rest")).where(F.size("rest") >= SMALLEST_SET)
    held = _stored(_grown(orders.select(F.array().cast("array<string>").alias("products"), "rest")))
    found, size = None, 1
    while found is None or held.limit(1).count():
        size += 1
        sets = _grown(held)
        frequent = _stored(sets.groupBy("products").agg(F.count("*").alias("orders_together")).where(F.col("orders_together") >= min_orders))
        if size >= SMALLEST_SET:
            found = frequent if found is None else found.unionAll(frequent)
        held = _stored(sets.where(F.size("rest") > 0).join(frequent, "products", "left_semi"))
    return found
