"""Source profiling: what the raw extracts look like before cleansing.

These are the looks a developer takes at bronze (and at the customer
join) to design the cleansing rules: repeated keys, stray spaces, code
domains, odd values, date order and join fan-out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import (
    breaks_identity,
    decode_erp_gender,
    is_untrimmed,
    normalize_country,
    parse_int_date,
    prefer_source,
    repair_price,
    repair_sales,
    strip_prefix,
    strip_separator,
)
from goldleaf.operators import count_untrimmed as count_untrimmed_values
from goldleaf.operators import long_values, rebuilt_end, repeated_keys
from goldleaf.plans.silver import latest_customers

# Birthdates before this day are flagged while profiling.
PROFILE_OLDEST_BIRTHDATE = dt.date(1925, 1, 1)

# Customer number fragment searched for by default.
DEFAULT_ID_FRAGMENT = "00000010001"

# Order number looked up by default.
DEFAULT_ORDER_NUMBER = "SO00000043000"


def profile_keys(raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Raw customer and product ids that are NULL or repeated, with counts."""
    def keyed(df: DataFrame, key: str, source: str) -> DataFrame:
        return repeated_keys(df, key, "row_count").select(
            F.lit(source).alias("source"), F.col(key).cast("long").alias("id"), "row_count")

    return keyed(raw_customers, "cst_id", "crm_cust_info").unionByName(keyed(raw_products, "prd_id", "crm_prd_info"))


def preview_latest(raw_customers: DataFrame) -> DataFrame:
    """The newest raw record per customer id, NULL ids forming one group."""
    latest = latest_customers(raw_customers, drop_null_keys=False)
    return latest.select(*raw_customers.columns, F.lit(1).alias("flag_last"))


def count_untrimmed(raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Untrimmed values per customer and product text column that cleansing trims."""
    return count_untrimmed_values(
        raw_customers, "crm_cust_info", ["cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
    ).unionByName(count_untrimmed_values(raw_products, "crm_prd_info", ["prd_nm", "prd_line"]))


def list_untrimmed(raw_sales: DataFrame, raw_locations: DataFrame, raw_categories: DataFrame) -> DataFrame:
    """Order numbers, location fields and category fields with surrounding spaces."""
    stacked = (
        long_values(raw_sales, "crm_sales_details", ["sls_ord_num"])
        .unionByName(long_values(raw_locations, "erp_loc_a101", ["cid", "cntry"]))
        .unionByName(long_values(raw_categories, "erp_px_cat_g1v2", ["cat", "subcat", "maintenance"]))
    )
    return stacked.where(is_untrimmed("value"))


def profile_domains(raw_customers: DataFrame, raw_products: DataFrame, raw_locations: DataFrame,
                    raw_categories: DataFrame) -> DataFrame:
    """Distinct raw values of every coded or categorical column."""
    stacked = (
        long_values(raw_customers, "crm_cust_info", ["cst_gndr", "cst_marital_status"])
        .unionByName(long_values(raw_products, "crm_prd_info", ["prd_line"]))
        .unionByName(long_values(raw_locations, "erp_loc_a101", ["cntry"]))
        .unionByName(long_values(raw_categories, "erp_px_cat_g1v2", ["cat", "subcat", "maintenance"]))
    )
    return stacked.distinct()


def profile_cost(raw_products: DataFrame) -> DataFrame:
    """Raw costs that are missing, zero or negative."""
    return raw_products.where(F.col("prd_cost").isNull() | (F.col("prd_cost") <= 0)).select(
        F.col("prd_id").cast("long").alias("prd_id"), "prd_cost")


def profile_date_order(raw_products: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """One row per raw record and broken date-order rule."""
    def problem(df: DataFrame, cond, source: str, record_id, label: str) -> DataFrame:
        return df.where(cond).select(F.lit(source).alias("source"), record_id.alias("record_id"),
                                     F.lit(label).alias("problem"))

    order = F.col("sls_order_dt")
    return (
        problem(raw_products, F.col("prd_end_dt") < F.col("prd_start_dt"), "crm_prd_info",
                F.col("prd_id").cast("string"), "end before start")
        .unionByName(problem(raw_sales, order > F.col("sls_ship_dt"), "crm_sales_details",
                             F.col("sls_ord_num"), "order after ship"))
        .unionByName(problem(raw_sales, order > F.col("sls_due_dt"), "crm_sales_details",
                             F.col("sls_ord_num"), "order after due"))
    )


def preview_validity(raw_products: DataFrame) -> DataFrame:
    """Each raw version with its start and the end rebuilt from the next start."""
    start = F.to_date("prd_start_dt")
    return raw_products.select(
        F.col("prd_id").cast("long").alias("prd_id"), "prd_key", start.alias("prd_start_dt"),
        rebuilt_end("prd_key", start, "prd_start_dt", "prd_id").alias("prd_end_dt"),
    )


def lookup_order(raw_sales: DataFrame, order_number: str = DEFAULT_ORDER_NUMBER) -> DataFrame:
    """One order's raw lines with their integer dates parsed."""
    return raw_sales.where(F.col("sls_ord_num") == F.lit(order_number)).select(
        "sls_ord_num", "sls_prd_key", F.col("sls_cust_id").cast("long").alias("sls_cust_id"),
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        "sls_sales", "sls_quantity", "sls_price",
    )


def preview_sales_repair(raw_sales: DataFrame) -> DataFrame:
    """Each distinct broken raw triple next to its repaired amount and price."""
    raw = ("sls_sales", "sls_quantity", "sls_price")
    return raw_sales.where(breaks_identity(*raw)).select(
        F.col("sls_sales").alias("old_sls_sales"),
        "sls_quantity",
        F.col("sls_price").alias("old_sls_price"),
        repair_sales(*raw).alias("sls_sales"),
        repair_price(*raw).alias("sls_price"),
    ).distinct()


def search_ids(raw_demographics: DataFrame, raw_locations: DataFrame, fragment: str = DEFAULT_ID_FRAGMENT) -> DataFrame:
    """ERP customer numbers containing ``fragment``."""
    def found(df: DataFrame, source: str) -> DataFrame:
        return df.where(F.col("cid").contains(fragment)).select(F.lit(source).alias("source"), "cid")

    return found(raw_demographics, "erp_cust_az12").unionByName(found(raw_locations, "erp_loc_a101"))


def preview_id_cleanup(raw_demographics: DataFrame, raw_locations: DataFrame) -> DataFrame:
    """ERP customer numbers before and after cleanup."""
    return raw_demographics.select(
        F.lit("erp_cust_az12").alias("source"), F.col("cid").alias("raw_cid"), strip_prefix("cid", "NAS").alias("cid")
    ).unionByName(raw_locations.select(
        F.lit("erp_loc_a101").alias("source"), F.col("cid").alias("raw_cid"), strip_separator("cid", "-").alias("cid")
    ))


def profile_birthdates(raw_demographics: DataFrame, as_of: dt.date) -> DataFrame:
    """Raw birthdates before 1925 or in the future, with cleaned ids."""
    bdate = F.col("bdate")
    return raw_demographics.where((bdate < F.lit(PROFILE_OLDEST_BIRTHDATE)) | (bdate > F.lit(as_of))).select(
        strip_prefix("cid", "NAS").alias("cid"), "bdate", "gen")


def mapping_audit(raw_demographics: DataFrame, raw_locations: DataFrame) -> DataFrame:
    """Each distinct raw gender and country value next to its standard value."""
    genders = raw_demographics.select("gen").distinct().select(
        F.lit("gen").alias("column_name"), F.col("gen").alias("raw_value"),
        decode_erp_gender("gen").alias("standard_value"))
    countries = raw_locations.select("cntry").distinct().select(
        F.lit("cntry").alias("column_name"), F.col("cntry").alias("raw_value"),
        normalize_country("cntry").alias("standard_value"))
    return genders.unionByName(countries)


def check_join_fanout(joined: DataFrame) -> DataFrame:
    """Customer numbers repeated by the ERP joins."""
    return repeated_keys(joined, "cst_key", "row_count", include_null=False)


def gender_conflicts(joined: DataFrame) -> DataFrame:
    return joined.select("cst_gndr", "gen").distinct()


def gender_resolution(joined: DataFrame) -> DataFrame:
    return gender_conflicts(joined).select("cst_gndr", "gen", prefer_source("cst_gndr", "gen").alias("gender"))
