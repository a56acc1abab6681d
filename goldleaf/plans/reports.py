"""Customer and product reports: one wide row per buyer and per sold product.

Both reports aggregate the dated fact by surrogate key first and only then
attach dimension attributes, so the dimension join sees one row per key.
Sales without a dimension row collapse into one row with a NULL key.
A fact that tells where its lines lie (``DEALT_BY``) is counted there: a
customer's orders and products, and a product's customers, need not be moved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import (
    age_group,
    completed_months,
    completed_years,
    customer_segment,
    full_name,
    int_div,
    mean_rounded,
    product_segment,
)
from goldleaf.plans.analytics import dated
from goldleaf.plans.star import DEALT_BY

REPORT_CUSTOMER_COLUMNS = (
    "customer_key", "customer_number", "customer_name", "age", "age_group", "customer_segment",
    "last_order_date", "recency", "total_orders", "total_sales", "total_quantity", "total_products",
    "lifespan", "avg_order_value", "avg_monthly_spend",
)

REPORT_PRODUCT_COLUMNS = (
    "product_key", "product_name", "category", "subcategory", "cost", "last_sale_date",
    "recency_in_months", "product_segment", "lifespan", "total_orders", "total_sales",
    "total_quantity", "total_customers", "avg_selling_price", "avg_order_revenue",
    "avg_monthly_revenue",
)


def _per_month(total: str, lifespan: str) -> Column:
    """Total spread over the lifespan in months; the total itself for 0 months."""
    return F.when(F.col(lifespan) == 0, F.col(total).cast("double")).otherwise(
        F.col(total).cast("double") / F.col(lifespan))


def _per_order(total: str, orders: str, zero_when: str) -> Column:
    return F.when(F.col(zero_when) == 0, F.lit(0).cast("long")).otherwise(int_div(total, orders))


# Width of the source system's fixed-width text columns.
SOURCE_TEXT_WIDTH = 50


def _per_customer(lines: DataFrame) -> DataFrame:
    """Dates, totals and numbers of orders and products per customer key."""
    dates = F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")
    totals = F.sum("sales_amount").cast("long").alias("total_sales"), F.sum("quantity").cast("long").alias("total_quantity")

    def compared(some: DataFrame) -> DataFrame:
        return some.groupBy("customer_key").agg(
            F.count_distinct("order_number").alias("total_orders"), F.count_distinct("product_key").alias("total_products"), *dates, *totals)

    if DEALT_BY[1] not in lines.columns:
        return compared(lines)
    together = F.col("customer_key").isNotNull() & (F.col(DEALT_BY[1]) == 0)
    # Each line once for its order and once for its product, so that one grouping finds the different ones of both.
    none = F.lit(None)
    halves = F.array(F.struct("order_number", none.alias("product_key"), "sales_amount", "quantity"),
                     F.struct(none.alias("order_number"), "product_key", none.alias("sales_amount"), none.alias("quantity")))
    different = lines.select("customer_key", *DEALT_BY, "order_date", F.inline(halves)).groupBy(
        "customer_key", *DEALT_BY, "order_number", "product_key").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"),
        F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("units"))
    # Tested on groups, not on lines, so that both parts of the result read the lines as they were dealt once.
    in_place = different.groupBy("customer_key", *DEALT_BY).agg(
        F.count("order_number").alias("total_orders"), F.count("product_key").alias("total_products"),
        F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date"),
        F.sum("sales").cast("long").alias("total_sales"), F.sum("units").cast("long").alias("total_quantity"),
        F.bool_and(together).alias("together")).where("together").drop("together", *DEALT_BY)
    return in_place.unionByName(compared(lines.where(~together)))


def _per_product(lines: DataFrame, unit_price: Column) -> DataFrame:
    """Dates, totals and numbers of orders and customers per product key."""
    if DEALT_BY[1] not in lines.columns:
        return lines.groupBy("product_key").agg(
            F.min("order_date").alias("first_sale_date"), F.max("order_date").alias("last_sale_date"),
            F.count_distinct("order_number").alias("total_orders"), F.count_distinct("customer_key").alias("total_customers"),
            F.sum("sales_amount").cast("long").alias("total_sales"), F.sum("quantity").cast("long").alias("total_quantity"),
            F.sum(unit_price).alias("unit_prices"), F.count(unit_price).alias("priced_lines"))
    pairs = lines.groupBy("product_key", "customer_key", *DEALT_BY).agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"), F.sum("sales_amount").alias("sales"),
        F.sum("quantity").alias("units"), F.sum(unit_price).alias("prices"), F.count(unit_price).alias("priced"))
    together = F.col(DEALT_BY[1]) == 0
    sums = pairs.groupBy("product_key").agg(
        F.min("first").alias("first_sale_date"), F.max("last").alias("last_sale_date"),
        (F.count(F.when(together, F.col("customer_key"))) + F.count_distinct(F.when(~together, F.col("customer_key")))).alias("total_customers"),
        F.sum("sales").cast("long").alias("total_sales"), F.sum("units").cast("long").alias("total_quantity"),
        F.sum("prices").alias("unit_prices"), F.sum("priced").alias("priced_lines"))
    # Which orders hold a product does not depend on their customers, so these lines need not meet them.
    orders = (lines.select(F.col("product_key").alias("ordered"), "order_number").distinct()
              .groupBy("ordered").agg(F.count("order_number").alias("total_orders")))
    return sums.join(orders, F.col("product_key").eqNullSafe(F.col("ordered"))).drop("ordered")


def report_customers(f: DataFrame, c: DataFrame, as_of: dt.date, as_written: bool = False) -> DataFrame:
    """One row per buying customer key from dated sales.

    ``as_written`` gives the report as the original statement produced it:
    names padded to the source's fixed width, and 14 columns, because a
    missing comma published the distinct product count under the name
    ``lifespan`` (monthly spend still divides by the true lifespan).
    """
    per_customer = _per_customer(dated(f))
    people = c.select("customer_key", "customer_number", "first_name", "last_name", "birthdate")
    joined = per_customer.join(people, "customer_key", "left")
    shaped = joined.select(
        "*",
        completed_years("birthdate", as_of).alias("age"),
        completed_months("first_order_date", "last_order_date").cast("int").alias("lifespan"),
        completed_months("last_order_date", F.lit(as_of)).cast("int").alias("recency"),
    )
    name = full_name("first_name", "last_name", SOURCE_TEXT_WIDTH if as_written else None)
    columns = [
        "customer_key",
        "customer_number",
        name.alias("customer_name"),
        "age",
        age_group("age").alias("age_group"),
        customer_segment("lifespan", "total_sales").alias("customer_segment"),
        "last_order_date",
        "recency",
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_products",
        "lifespan",
        _per_order("total_sales", "total_orders", "total_sales").alias("avg_order_value"),
        _per_month("total_sales", "lifespan").alias("avg_monthly_spend"),
    ]
    if as_written:
        columns = [c for c in columns if not (isinstance(c, str) and c in ("total_products", "lifespan"))]
        columns.insert(11, F.col("total_products").alias("lifespan"))
    return shaped.select(*columns)


def report_products(f: DataFrame, p: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per sold product key from dated sales."""
    unit_price = F.col("sales_amount").cast("decimal(20,0)") / F.nullif("quantity", F.lit(0)).cast("decimal(20,0)")
    per_product = _per_product(dated(f), unit_price).withColumn(
        "mean_unit_price", F.col("unit_prices") / F.nullif("priced_lines", F.lit(0)).cast("decimal(20,0)"))
    attrs = p.select("product_key", "product_name", "category", "subcategory", "cost")
    joined = per_product.join(attrs, "product_key", "left")
    shaped = joined.select(
        "*",
        completed_months("first_sale_date", "last_sale_date").cast("int").alias("lifespan"),
        completed_months("last_sale_date", F.lit(as_of)).cast("int").alias("recency_in_months"),
    )
    return shaped.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        "last_sale_date",
        "recency_in_months",
        product_segment("total_sales").alias("product_segment"),
        "lifespan",
        "total_orders",
        "total_sales",
        "total_quantity",
        "total_customers",
        mean_rounded("mean_unit_price", 1).alias("avg_selling_price"),
        _per_order("total_sales", "total_orders", "total_orders").alias("avg_order_revenue"),
        _per_month("total_sales", "lifespan").alias("avg_monthly_revenue"),
    )
