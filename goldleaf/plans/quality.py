"""Data-quality checks run after a load.

Each check returns the offending rows, or the distinct values of a coded
column for a person to review.  A check that passes returns no rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions import breaks_identity, invalid_int_date, is_untrimmed
from goldleaf.operators import lookup_join, repeated_keys, untrimmed_rows
from goldleaf.plans.silver import silver_sales_columns

# Birthdates before this day are implausible.
OLDEST_PLAUSIBLE_BIRTHDATE = dt.date(1924, 1, 1)


# ---------------------------------------------------------------- silver customers

def check_customer_id(customers: DataFrame) -> DataFrame:
    return repeated_keys(customers, "cst_id", "row_count").select("cst_id", "row_count")


def check_customer_spaces(customers: DataFrame) -> DataFrame:
    return customers.where(is_untrimmed("cst_key")).select("cst_key")


def domain_marital(customers: DataFrame) -> DataFrame:
    return customers.select("cst_marital_status").distinct()


# ---------------------------------------------------------------- silver products

def check_product_id(products: DataFrame) -> DataFrame:
    return repeated_keys(products, "prd_id", "row_count").select("prd_id", "row_count")


def check_product_spaces(products: DataFrame) -> DataFrame:
    return products.where(is_untrimmed("prd_nm")).select("prd_nm")


def check_product_cost(products: DataFrame) -> DataFrame:
    """Negative or missing costs; zero passes."""
    return products.where((F.col("prd_cost") < 0) | F.col("prd_cost").isNull()).select("prd_cost")


def domain_product_line(products: DataFrame) -> DataFrame:
    return products.select("prd_line").distinct()


def check_validity_order(products: DataFrame) -> DataFrame:
    return products.where(F.col("prd_end_dt") < F.col("prd_start_dt"))


# ---------------------------------------------------------------- sales

def check_int_dates(raw_sales: DataFrame, column: str = "sls_due_dt") -> DataFrame:
    """Raw integer dates that cannot be valid ``yyyyMMdd`` dates; 0 shows as NULL."""
    return raw_sales.where(invalid_int_date(column)).select(F.nullif(F.col(column), F.lit(0)).alias(column))


def ordered_after_shipping_or_due() -> Column:
    """True for a line whose order date lies after its ship or due date."""
    return (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt"))


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    """Lines ordered after they were shipped or due."""
    return sales.where(ordered_after_shipping_or_due())


def check_sales_identity(sales: DataFrame) -> DataFrame:
    """Distinct amount, quantity, price triples that break sales = quantity x price."""
    cols = ("sls_sales", "sls_quantity", "sls_price")
    return (
        sales.where(breaks_identity(*cols)).select(*cols).distinct()
        .orderBy(*[F.col(c).asc_nulls_last() for c in cols])
    )


def sales_check_counts(raw_sales: DataFrame) -> DataFrame:
    """Row counts of the three order-line checks from one scan of the lines.

    The checks look at raw due dates, at cleansed dates and at cleansed
    amounts; each as its own query would read the lines again, so here one
    aggregate counts all three (the identity check as distinct triples).
    """
    lines = raw_sales.select(F.col("sls_due_dt").alias("__raw_due"), *silver_sales_columns())
    triple = ("sls_sales", "sls_quantity", "sls_price")
    counted = lines.agg(
        F.count_if(F.coalesce(invalid_int_date("__raw_due"), F.lit(False))).alias("check_int_dates"),
        F.count_if(F.coalesce(ordered_after_shipping_or_due(), F.lit(False))).alias("check_sales_date_order"),
        F.count_distinct(F.when(breaks_identity(*triple), F.struct(*triple))).alias("check_sales_identity"),
    )
    names = ["check_int_dates", "check_sales_date_order", "check_sales_identity"]
    return counted.select(*[F.col(n).cast("long").alias(n) for n in names]).unpivot(
        [], names, "check_name", "n")


# ---------------------------------------------------------------- ERP tables

def check_birthdates(demographics: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct birthdates that are implausibly old or in the future."""
    bdate = F.col("bdate")
    return demographics.where((bdate < F.lit(OLDEST_PLAUSIBLE_BIRTHDATE)) | (bdate > F.lit(as_of))).select(
        "bdate").distinct()


def domain_gender(demographics: DataFrame) -> DataFrame:
    return demographics.select("gen").distinct()


def domain_country(locations: DataFrame) -> DataFrame:
    return locations.select("cntry").distinct().orderBy(F.col("cntry").asc_nulls_last())


def check_category_spaces(categories: DataFrame) -> DataFrame:
    return untrimmed_rows(categories, ["cat", "subcat", "maintenance"])


def domain_maintenance(categories: DataFrame) -> DataFrame:
    return categories.select("maintenance").distinct()


# ---------------------------------------------------------------- star schema

def check_customer_key(c: DataFrame) -> DataFrame:
    return repeated_keys(c, "customer_key", "duplicate_count", include_null=False)


def check_product_key(p: DataFrame) -> DataFrame:
    return repeated_keys(p, "product_key", "duplicate_count", include_null=False)


def _without_row(f: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """``f`` with a flag on the rows whose ``key`` is missing or finds no dimension row.

    Only the different keys of the facts meet the dimension, and facts only
    meet the keys that failed, if there are any.
    """
    known = dimension.select(key)
    unknown = f.select(key).where(F.col(key).isNotNull()).distinct().join(known, key, "left_anti").withColumnRenamed(key, "__unknown")
    flag, found = f"__no_{key}", unknown.count()
    if not found:
        return f.withColumn(flag, F.col(key).isNull())
    flagged = lookup_join(f, unknown, F.col(key) == F.col("__unknown"), "left", lookup_rows=found, keys=(key, "__unknown"), counted=f)
    return flagged.withColumn(flag, F.col(key).isNull() | F.col("__unknown").isNotNull()).drop("__unknown")


def check_orphans(f: DataFrame, c: DataFrame, p: DataFrame) -> DataFrame:
    """Facts whose customer or product key finds no dimension row.

    The orphans are then given the attributes of whichever dimension they do
    match: each dimension is broadcast when its counted size allows, and
    otherwise hot keys are salted and facts without a key spread over all
    tasks.
    """
    customers, products = c.count(), p.count()
    flagged = _without_row(_without_row(f, c, "customer_key"), p, "product_key")
    orphans = flagged.where("__no_customer_key or __no_product_key").select(*f.columns)
    fact_cols = list(f.columns)
    customer_cols = [x for x in c.columns if x != "customer_key"]
    product_cols = [x for x in p.columns if x != "product_key"]
    enriched = lookup_join(orphans, c.withColumnRenamed("customer_key", "__ck"), F.col("customer_key") == F.col("__ck"), "left",
                           lookup_rows=customers, keys=("customer_key", "__ck"), counted=f)
    enriched = lookup_join(enriched, p.withColumnRenamed("product_key", "__pk"), F.col("product_key") == F.col("__pk"), "left",
                           lookup_rows=products, keys=("product_key", "__pk"), counted=f)
    return enriched.select(*fact_cols, *customer_cols, *product_cols)


# ---------------------------------------------------------------- summaries

def summarize_checks(spark: SparkSession, checks: dict[str, DataFrame], listings: set[str] = frozenset(),
                     counted: DataFrame | None = None, order: list[str] | None = None) -> DataFrame:
    """One row per check with the number of rows it returns.

    ``passed`` is true for an empty result and NULL for value listings,
    which a person judges.  All checks are counted in one Spark job: each
    result contributes only its check name to a union that is grouped.
    ``counted`` adds checks already counted elsewhere, as (check_name, n).
    """
    all_names = order or list(checks)
    names = spark.createDataFrame([(n,) for n in all_names], "check_name string")
    tagged = None
    for name, df in checks.items():
        part = df.select(F.lit(name).alias("check_name"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy("check_name").agg(F.count(F.lit(1)).alias("n"))
    if counted is not None:
        counts = counts.unionByName(counted.select("check_name", F.col("n").cast("long")))
    rows = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    passed = rows == 0
    if listings:
        passed = F.when(F.col("check_name").isin(*listings), F.lit(None).cast("boolean")).otherwise(passed)
    return names.join(F.broadcast(counts), "check_name", "left").select(
        "check_name", rows.alias("result_rows"), passed.alias("passed"))
