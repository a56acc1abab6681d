"""What is likely to be sold next, and to whom, from what was sold before a given day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.settings import scratch_path

# A category's sales are taken to grow or shrink by no more than this factor from year to year.
LARGEST_GROWTH = 2.0

# Days after which an earlier order counts for 1/e of one placed today.
MEMORY_DAYS = 365
AHEAD_MONTHS = 3


def forecast_category_sales(fact: DataFrame, products: DataFrame, cutoff: dt.date) -> DataFrame:
    """Each category's monthly sales in the year from ``cutoff`` on, forecast and actual.

    A category is expected to sell what it sold in the last twelve months,
    times its growth over the twelve before, spread over the calendar months
    as all sales of those two years were.  A single category's months are too
    noisy to be repeated one by one.  Only sales before ``cutoff`` enter the
    forecast.  Sales without a product or category are one category, NULL.
    The monthly sums are stored, so that the fact is read once.
    """
    day = F.lit(cutoff)
    # The fact shrinks to one row per product and month before it meets the products.
    monthly = (fact.where("order_date is not null").groupBy("product_key", F.trunc("order_date", "month").alias("month"))
               .agg(F.sum("sales_amount").alias("amount")).join(products.select("product_key", "category"), "product_key", "left")
               .groupBy("category", "month").agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("amount")))
    path = scratch_path(fact.sparkSession, "goldleaf", "monthly")
    monthly.write.parquet(path)
    monthly = fact.sparkSession.read.schema(monthly.schema).parquet(path)
    before = monthly.where(F.col("month") < day)
    last_year, last_two = F.col("month") >= F.add_months(day, -12), F.col("month") >= F.add_months(day, -24)

    seasons = before.where(last_two).groupBy(F.month("month").alias("season")).agg(F.sum("amount").alias("season_amount"))
    yearly = before.groupBy("category").agg(
        F.sum(F.when(last_year, F.col("amount")).otherwise(0)).alias("last"),
        F.sum(F.when(last_two & ~last_year, F.col("amount")).otherwise(0)).alias("earlier"))
    growth = F.when((F.col("earlier") > 0), F.least(F.greatest(F.col("last") / F.col("earlier"), F.lit(1 / LARGEST_GROWTH)),
                                                    F.lit(LARGEST_GROWTH))).otherwise(1.0)
    total = seasons.agg(F.sum("season_amount")).first()[0] or 1
    expected = F.col("last") * growth * F.coalesce(F.col("season_amount"), F.lit(0)) / F.lit(total)
    ahead = yearly.withColumn("month", F.explode(F.sequence(day, F.add_months(day, 11), F.expr("interval 1 month"))))
    actual = monthly.where(F.col("month") >= day).select(F.col("category").alias("sold_category"), F.col("month").alias("sold_month"),
                                                         F.col("amount").alias("sold"))
    return (ahead.join(seasons, F.month("month") == F.col("season"), "left")
            .join(actual, F.col("category").eqNullSafe(F.col("sold_category")) & (F.col("month") == F.col("sold_month")), "left")
            .select("category", "month", F.greatest(expected, F.lit(0.0)).cast("double").alias("forecast_sales"),
                    F.coalesce("sold", F.lit(0)).cast("long").alias("actual_sales")))


def predict_next_buyers(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """How likely each earlier buyer is to order within three months from ``cutoff`` on.

    Takes cleansed order lines.  Customers are taken to order at steady rates
    of their own, which differ between them as a gamma distribution does; the
    distribution is fitted to all buyers.  Days with orders count less the
    longer they are past.  ``bought_again`` tells what happened.
    """
    day = F.lit(cutoff)
    past = F.col("sls_order_dt") < day
    days = sales.where(F.col("sls_cust_id").isNotNull() & (F.col("sls_order_dt") < F.add_months(day, AHEAD_MONTHS))).select(
        F.col("sls_cust_id").alias("customer_id"), "sls_order_dt").distinct()
    buyers = days.groupBy("customer_id").agg(
        F.sum(F.when(past, F.exp(-F.date_diff(day, "sls_order_dt") / MEMORY_DAYS))).alias("orders"),
        F.max(~past).alias("bought_again")).where("orders is not null")
    mean, variance = buyers.agg(F.avg("orders"), F.var_pop("orders")).first()
    mean = max(mean or 0.0, 1e-9)
    shape = mean * mean / max((variance or 0.0) - mean / 2, 0.01 * mean)  # decayed counts of steady buyers vary by half their mean
    seen = MEMORY_DAYS * (1 + shape / mean)
    none = F.pow(F.lit(seen / (seen + 30.4 * AHEAD_MONTHS)), F.col("orders") + shape)
    return buyers.select("customer_id", F.round(1 - none, 9).alias("score"), "bought_again")
