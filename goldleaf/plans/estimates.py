"""Cheap estimates for very large sales histories: distinct customers and order values.

HyperLogLog++ sketches are merged across partitions, so each estimate
costs at most a few kilobytes of state per group however many lines or
customers it covers.  A relative standard deviation of 1% keeps the
estimates well inside a 5% error.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Relative standard deviation asked of the sketches.
SKETCH_RSD = 0.01

# Customers kept in a day's summary, as a power of two: a relative standard
# deviation of 0.8%, so an error of 5% is out of reach.
SUMMARY_SIZE = 14

# Values kept in a quantile sketch: ranks are off by less than 0.5%.
QUANTILE_SIZE = 800


def approx_monthly_buyers(sales: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct buyers per calendar month of the cleansed order date."""
    dated = sales.where(F.col("sls_order_dt").isNotNull())
    out = dated.groupBy(
        F.year("sls_order_dt").alias("order_year"), F.month("sls_order_dt").alias("order_month")
    ).agg(F.approx_count_distinct("sls_cust_id", rsd).cast("double").alias("approx_customers"))
    return out.orderBy("order_year", "order_month")


def approx_product_reach(raw_sales: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Estimated distinct buyers per product number sold.

    Most products have few buyers, so their sketches grow with the buyers
    seen: there may be as many as products, in every task.
    """
    size = max(4, min(21, math.ceil(2 * math.log2(1.04 / rsd))))
    sketch = F.hll_sketch_agg("sls_cust_id", F.lit(size))
    return raw_sales.groupBy("sls_prd_key").agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_customers"))


def daily_buyers(sales: DataFrame) -> DataFrame:
    """A summary of each day's buyers: ``day`` and a theta sketch, which can be united with others."""
    dated = sales.where("sls_order_dt is not null")
    return dated.groupBy(F.col("sls_order_dt").alias("day")).agg(
        F.theta_sketch_agg(F.col("sls_cust_id"), F.lit(SUMMARY_SIZE)).alias("buyers"))


def _united(column: str) -> Column:
    return F.theta_union_agg(F.col(column), F.lit(SUMMARY_SIZE))


def buyers_between(summaries: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Estimated number of different buyers from ``first_day`` to ``last_day``, from the summaries alone."""
    united = summaries.where(F.col("day").between(F.lit(first_day), F.lit(last_day))).agg(_united("buyers").alias("buyers"))
    return united.select(F.coalesce(F.theta_sketch_estimate("buyers"), F.lit(0)).cast("double").alias("approx_customers"))


def buyers_in_any_period(summaries: DataFrame) -> DataFrame:
    """Estimated buyers for every pair of months with sales, from the summaries alone.

    Each first month unites the months after it one by one, so a period costs
    one union whatever its length.
    """
    months = summaries.groupBy(F.trunc("day", "month").alias("last_month")).agg(_united("buyers").alias("buyers"))
    starts = months.select(F.col("last_month").alias("first_month"))
    periods = starts.join(months, F.col("first_month") <= F.col("last_month"))
    so_far = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return periods.select("first_month", "last_month", _united("buyers").over(so_far).alias("buyers")).select(
        "first_month", "last_month", F.theta_sketch_estimate("buyers").cast("double").alias("approx_customers"))


def order_value_percentiles(sales: DataFrame) -> DataFrame:
    """Number of orders and percentiles of their values, per month and (month NULL) per year.

    An order's date is its earliest; orders without an amount or a date are
    left out.  Years come from merging their months' quantile sketches.
    """
    orders = (sales.groupBy("sls_ord_num").agg(F.sum("sls_sales").alias("value"), F.min("sls_order_dt").alias("date"))
              .where("value is not null and date is not null"))
    months = orders.groupBy(F.year("date").alias("order_year"), F.month("date").alias("order_month")).agg(
        F.count("*").alias("total_orders"), F.kll_sketch_agg_bigint("value", F.lit(QUANTILE_SIZE)).alias("values"))
    years = months.groupBy("order_year").agg(
        F.lit(None).cast("int").alias("order_month"), F.sum("total_orders").alias("total_orders"),
        F.kll_merge_agg_bigint("values", F.lit(QUANTILE_SIZE)).alias("values"))
    return months.unionByName(years).select(
        "order_year", "order_month", "total_orders",
        *[F.kll_sketch_get_quantile_bigint("values", F.lit(share / 100)).alias(f"p{share}") for share in (50, 90, 99)])
