"""Silver layer: cleansed, conformed copies of the six bronze tables.

Each transform is one ``select`` over its bronze table, so every output
column is computed from the *raw* input columns even where an output
reuses an input's name (the repaired price reads the raw amount, the
split key reads the raw key).  Only customers and products shuffle, once
each; the other four are row-by-row projections.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import (
    decode_crm_gender,
    decode_erp_gender,
    decode_marital,
    decode_product_line,
    normalize_country,
    null_after,
    parse_int_date,
    repair_price,
    repair_sales,
    split_category_id,
    split_product_number,
    strip_prefix,
    strip_separator,
)
from goldleaf.operators import keep_latest, rebuilt_end

AUDIT_COLUMN = "dwh_create_date"

# Columns that decide which of a customer's equally new records is kept.
CUSTOMER_TIE_BREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def with_load_time(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Stamp every row with the load time, one value for the whole load."""
    return df.withColumn(AUDIT_COLUMN, F.lit(loaded_at).cast("timestamp_ntz"))


def _stamp(df: DataFrame, loaded_at: dt.datetime | None) -> DataFrame:
    return df if loaded_at is None else with_load_time(df, loaded_at)


def latest_customers(bronze: DataFrame, drop_null_keys: bool = True) -> DataFrame:
    """The newest bronze record per customer id (NULL date counts as newest)."""
    return keep_latest(bronze, ["cst_id"], "cst_create_date", CUSTOMER_TIE_BREAK, drop_null_keys=drop_null_keys)


def cleaned_customers(records: DataFrame) -> DataFrame:
    """Bronze customer records with trimmed names and decoded codes."""
    return records.select(
        F.col("cst_id").cast("long").alias("cst_id"),
        "cst_key",
        F.trim("cst_firstname").alias("cst_firstname"),
        F.trim("cst_lastname").alias("cst_lastname"),
        decode_marital("cst_marital_status").alias("cst_marital_status"),
        decode_crm_gender("cst_gndr").alias("cst_gndr"),
        "cst_create_date",
    )


def silver_customers(bronze: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """One clean row per customer id: newest record, trimmed names, decoded codes."""
    return _stamp(cleaned_customers(latest_customers(bronze)), loaded_at)


def silver_products(bronze: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Every product version with split key, default cost, decoded line and rebuilt validity."""
    start = F.to_date("prd_start_dt")
    return _stamp(bronze.select(
        F.col("prd_id").cast("long").alias("prd_id"),
        split_category_id("prd_key").alias("cat_id"),
        split_product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode_product_line("prd_line").alias("prd_line"),
        start.alias("prd_start_dt"),
        rebuilt_end("prd_key", start, "prd_start_dt", "prd_id").alias("prd_end_dt"),
    ), loaded_at)


def silver_sales_columns(lenient_dates: bool = False) -> list[Column]:
    """The cleansed order-line columns, as expressions over the bronze columns."""
    return [
        F.col("sls_ord_num"),
        F.col("sls_prd_key"),
        F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        parse_int_date("sls_order_dt", lenient_dates).alias("sls_order_dt"),
        parse_int_date("sls_ship_dt", lenient_dates).alias("sls_ship_dt"),
        parse_int_date("sls_due_dt", lenient_dates).alias("sls_due_dt"),
        repair_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        F.col("sls_quantity"),
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    ]


def silver_sales(bronze: DataFrame, loaded_at: dt.datetime | None = None, lenient_dates: bool = False) -> DataFrame:
    """Every order line with real dates and repaired amount and price; none dropped."""
    return _stamp(bronze.select(*silver_sales_columns(lenient_dates)), loaded_at)


def silver_locations(bronze: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Joinable customer numbers (hyphens removed) and spelled-out countries."""
    return _stamp(bronze.select(
        strip_separator("cid", "-").alias("cid"),
        normalize_country("cntry").alias("cntry"),
    ), loaded_at)


def silver_demographics(bronze: DataFrame, as_of: dt.date, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Joinable customer numbers ('NAS' prefix removed), no future birthdates, standard gender."""
    return _stamp(bronze.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_after("bdate", as_of).alias("bdate"),
        decode_erp_gender("gen").alias("gen"),
    ), loaded_at)


def silver_categories(bronze: DataFrame, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The category lookup, unchanged."""
    return _stamp(bronze.select("id", "cat", "subcat", "maintenance"), loaded_at)


def build_silver(bronze: dict[str, DataFrame], as_of: dt.date,
                 loaded_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """All six silver tables from the six bronze tables."""
    return {
        "silver_customers": silver_customers(bronze["crm_cust_info"], loaded_at),
        "silver_products": silver_products(bronze["crm_prd_info"], loaded_at),
        "silver_sales": silver_sales(bronze["crm_sales_details"], loaded_at),
        "silver_locations": silver_locations(bronze["erp_loc_a101"], loaded_at),
        "silver_demographics": silver_demographics(bronze["erp_cust_az12"], as_of, loaded_at),
        "silver_categories": silver_categories(bronze["erp_px_cat_g1v2"], loaded_at),
    }
