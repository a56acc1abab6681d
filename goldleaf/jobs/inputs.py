"""Shared inputs of the jobs: bronze, silver and the star schema from raw extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from goldleaf.plans import silver as silver_plans
from goldleaf.plans.star import StarSchema, build_star, dim_customers, dim_products, linked_sales
from goldleaf.settings import as_date
from goldleaf.sources.extracts import read_bronze


def bronze(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One extract as bronze rows (trailing spaces removed)."""
    return read_bronze(spark, source_dir, [name])[name]


def silver(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
           loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All six silver tables, derived from the extracts."""
    return silver_plans.build_silver(read_bronze(spark, source_dir), as_date(as_of), loaded_at)


def star(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
         as_written: bool = False) -> StarSchema:
    """Dimensions and fact derived from the extracts."""
    return build_star(silver(spark, source_dir, as_of), as_written)


def sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact without surrogate keys, for jobs that only measure sales."""
    return linked_sales(silver(spark, source_dir))


def customer_dimension(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                       as_written: bool = False) -> DataFrame:
    """Only the customer dimension, for jobs that need no facts."""
    s = read_bronze(spark, source_dir, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    return dim_customers(
        silver_plans.silver_customers(s["crm_cust_info"]),
        silver_plans.silver_demographics(s["erp_cust_az12"], as_date(as_of)),
        silver_plans.silver_locations(s["erp_loc_a101"]),
        as_written,
    ).frame


def product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Only the product dimension, for jobs that need no facts."""
    s = read_bronze(spark, source_dir, ["crm_prd_info", "erp_px_cat_g1v2"])
    return dim_products(
        silver_plans.silver_products(s["crm_prd_info"]),
        silver_plans.silver_categories(s["erp_px_cat_g1v2"]),
    ).frame
