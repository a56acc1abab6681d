"""All figures of the sales dashboards in one table, from one run of the warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.plans import analytics
from goldleaf.plans.loads import Warehouse
from goldleaf.sources.schemas import GOLD_TABLES
from goldleaf.sources.store import new_run_id

LAYER, TABLE = "dashboards", "dashboard_figures"


def _panel(name: str, rows: DataFrame, item: str | Column, value: str, month: Column | None = None) -> DataFrame:
    item = F.col(item) if isinstance(item, str) else item
    month = F.lit(None) if month is None else month
    return rows.select(F.lit(name).alias("panel"), month.cast("date").alias("month"), item.alias("item"), F.col(value).cast("double").alias("value"))


def dashboard_figures(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per figure: its panel, month (monthly sales only), item and value.

    Sales without a product, category, customer or country have a NULL item.
    """
    amount, month = F.sum("sales_amount").alias("amount"), F.trunc("order_date", "month").alias("month")
    # The fact shrinks to a row per key before it meets a dimension.
    monthly = (fact.where("order_date is not null").groupBy("product_key", month).agg(amount)
               .join(products.select("product_key", "category"), "product_key", "left")
               .groupBy("month", "category").agg(F.sum("amount").alias("amount")))
    by_country = (fact.groupBy("customer_key").agg(amount).join(customers.select("customer_key", "country"), "customer_key", "left")
                  .groupBy("country").agg(F.sum("amount").alias("amount")))
    metrics = analytics.key_metrics(fact, products, customers, ["Total Sales", "Average Price", "Total Customers"])
    full_name = F.concat(F.coalesce("first_name", F.lit("")), F.lit(" "), F.coalesce("last_name", F.lit("")))
    return reduce(DataFrame.unionByName, [
        _panel("metrics", metrics, "measure_name", "measure_value"),
        _panel("monthly sales", monthly, "category", "amount", F.col("month")),
        _panel("country sales", by_country, "country", "amount"),
        _panel("top products", analytics.top_products(fact, products), "product_name", "total_revenue"),
        _panel("bottom products", analytics.bottom_products(fact, products), "product_name", "total_revenue"),
        _panel("top customers", analytics.top_customers(fact, customers, 5), full_name, "total_revenue"),
        _panel("gender", analytics.customers_by_gender(customers), "gender", "total_customers"),
        _panel("segments", analytics.customer_segments(fact), "customer_segment", "total_customers"),
    ])


def publish_dashboard(warehouse: Warehouse, silver: dict[str, DataFrame]) -> DataFrame:
    """Build the star schema, write every figure from its stored tables and publish both together."""
    run_id, store = new_run_id(), warehouse.store
    warehouse.build_star_schema(silver, run_id=run_id, commit=False)
    gold = warehouse.tables("gold", GOLD_TABLES, run_id)
    store.write_table(run_id, LAYER, TABLE, lambda: dashboard_figures(gold["fact_sales"], gold["dim_products"], gold["dim_customers"]))
    store.commit(run_id, ["gold", LAYER])
    return store.read_table(LAYER, TABLE, run_id)
