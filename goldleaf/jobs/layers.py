"""Jobs that return one silver or gold table derived from the raw extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from goldleaf.jobs.inputs import bronze, customer_dimension, product_dimension, silver, star
from goldleaf.plans import silver as plans
from goldleaf.plans.star import customer_join
from goldleaf.settings import as_date, load_time


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """One clean row per CRM customer id."""
    return plans.silver_customers(bronze(spark, source_dir, "crm_cust_info"), load_time())


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product version with split key and rebuilt validity."""
    return plans.silver_products(bronze(spark, source_dir, "crm_prd_info"), load_time())


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line with real dates and repaired amounts."""
    return plans.silver_sales(bronze(spark, source_dir, "crm_sales_details"), load_time())


def silver_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer locations with joinable ids and spelled-out countries."""
    return plans.silver_locations(bronze(spark, source_dir, "erp_loc_a101"), load_time())


def silver_demographics(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Customer demographics with joinable ids and standard gender."""
    return plans.silver_demographics(bronze(spark, source_dir, "erp_cust_az12"), as_date(as_of), load_time())


def silver_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category lookup, unchanged."""
    return plans.silver_categories(bronze(spark, source_dir, "erp_px_cat_g1v2"), load_time())


def dim_customers(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                  as_written: bool = False) -> DataFrame:
    """Customer dimension with surrogate keys."""
    return customer_dimension(spark, source_dir, as_of, as_written)


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with surrogate keys."""
    return product_dimension(spark, source_dir)


def fact_sales(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Sales fact linked to both dimensions by surrogate keys."""
    return star(spark, source_dir, as_of).fact_sales


def preview_customer_join(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The three customer sources side by side after the customer joins."""
    s = silver(spark, source_dir, as_of)
    return customer_join(s["silver_customers"], s["silver_demographics"], s["silver_locations"])
