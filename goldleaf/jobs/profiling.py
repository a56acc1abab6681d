"""Jobs for source profiling and the distinct-customer estimates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.jobs.inputs import bronze
from goldleaf.jobs.layers import preview_customer_join
from goldleaf.plans import estimates as e
from goldleaf.plans import profiling as pr
from goldleaf.plans import quality as q
from goldleaf.plans import silver as silver_plans
from goldleaf.plans.matching import match_unlinked_customers as match_numbers
from goldleaf.plans.star import customer_join
from goldleaf.settings import as_date
from goldleaf.sources.extracts import extract_path, read_bronze, read_extract, to_bronze
from goldleaf.sources.schemas import RAW_SCHEMAS


def profile_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.profile_keys(bronze(spark, source_dir, "crm_cust_info"), bronze(spark, source_dir, "crm_prd_info"))


def preview_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.preview_latest(bronze(spark, source_dir, "crm_cust_info"))


def count_untrimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.count_untrimmed(bronze(spark, source_dir, "crm_cust_info"), bronze(spark, source_dir, "crm_prd_info"))


def list_untrimmed(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.list_untrimmed(bronze(spark, source_dir, "crm_sales_details"), bronze(spark, source_dir, "erp_loc_a101"),
                             bronze(spark, source_dir, "erp_px_cat_g1v2"))


def profile_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.profile_domains(bronze(spark, source_dir, "crm_cust_info"), bronze(spark, source_dir, "crm_prd_info"),
                              bronze(spark, source_dir, "erp_loc_a101"), bronze(spark, source_dir, "erp_px_cat_g1v2"))


def profile_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.profile_cost(bronze(spark, source_dir, "crm_prd_info"))


def profile_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.profile_date_order(bronze(spark, source_dir, "crm_prd_info"),
                                 bronze(spark, source_dir, "crm_sales_details"))


def preview_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.preview_validity(bronze(spark, source_dir, "crm_prd_info"))


def lookup_order(spark: SparkSession, source_dir: str, order_number: str = pr.DEFAULT_ORDER_NUMBER) -> DataFrame:
    """One order's lines.

    Bronze compares right-trimmed text, which the Parquet reader cannot
    evaluate; a raw value equal to the number after trimming starts with
    it, so that prefix test goes to the scan and skips row groups first.
    """
    raw = read_extract(spark, extract_path(source_dir, "crm_sales_details"), RAW_SCHEMAS["crm_sales_details"],
                       validate=False)
    narrowed = raw.where(F.col("sls_ord_num").startswith(order_number))
    return pr.lookup_order(to_bronze(narrowed), order_number)


def preview_sales_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.preview_sales_repair(bronze(spark, source_dir, "crm_sales_details"))


def search_ids(spark: SparkSession, source_dir: str, fragment: str = pr.DEFAULT_ID_FRAGMENT) -> DataFrame:
    return pr.search_ids(bronze(spark, source_dir, "erp_cust_az12"), bronze(spark, source_dir, "erp_loc_a101"),
                         fragment)


def preview_id_cleanup(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.preview_id_cleanup(bronze(spark, source_dir, "erp_cust_az12"), bronze(spark, source_dir, "erp_loc_a101"))


def profile_birthdates(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return pr.profile_birthdates(bronze(spark, source_dir, "erp_cust_az12"), as_date(as_of))


def mapping_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.mapping_audit(bronze(spark, source_dir, "erp_cust_az12"), bronze(spark, source_dir, "erp_loc_a101"))


def check_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.check_join_fanout(preview_customer_join(spark, source_dir))


def gender_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.gender_conflicts(preview_customer_join(spark, source_dir))


def gender_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.gender_resolution(preview_customer_join(spark, source_dir))


def approx_monthly_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per order month."""
    return e.approx_monthly_buyers(silver_plans.silver_sales(bronze(spark, source_dir, "crm_sales_details")))


def approx_product_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per product number."""
    return e.approx_product_reach(bronze(spark, source_dir, "crm_sales_details"))


def profile_sources(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One overview of the raw and cleansed sources.

    One row per profiling look with the number of rows it finds: repeated
    keys, untrimmed text, code domains, odd costs and dates, id cleanup,
    mapping pairs and customer-join fan-out.  The looks themselves are the
    other profiling jobs.
    """
    day = as_date(as_of)
    raw = read_bronze(spark, source_dir)
    cust, prd, sales = raw["crm_cust_info"], raw["crm_prd_info"], raw["crm_sales_details"]
    demo, loc, cat = raw["erp_cust_az12"], raw["erp_loc_a101"], raw["erp_px_cat_g1v2"]
    joined = customer_join(silver_plans.silver_customers(cust), silver_plans.silver_demographics(demo, day),
                           silver_plans.silver_locations(loc))
    looks = {
        "profile_keys": pr.profile_keys(cust, prd),
        "list_untrimmed": pr.list_untrimmed(sales, loc, cat),
        "profile_domains": pr.profile_domains(cust, prd, loc, cat),
        "profile_cost": pr.profile_cost(prd),
        "profile_date_order": pr.profile_date_order(prd, sales),
        "preview_sales_repair": pr.preview_sales_repair(sales),
        "profile_birthdates": pr.profile_birthdates(demo, day),
        "mapping_audit": pr.mapping_audit(demo, loc),
        "check_join_fanout": pr.check_join_fanout(joined),
        "gender_conflicts": pr.gender_conflicts(joined),
    }
    counted = q.summarize_checks(spark, looks)
    untrimmed = pr.count_untrimmed(cust, prd).groupBy().agg(F.sum("untrimmed").cast("long").alias("result_rows"))
    return counted.select(F.col("check_name").alias("profile"), "result_rows").unionByName(
        untrimmed.select(F.lit("count_untrimmed").alias("profile"), "result_rows"))


def match_unlinked_customers(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """ERP customer numbers without a CRM customer, and whom each most likely means."""
    raw = read_bronze(spark, source_dir, ["crm_cust_info", "erp_cust_az12", "erp_loc_a101"])
    return match_numbers(silver_plans.silver_customers(raw["crm_cust_info"]), {
        "erp_cust_az12": silver_plans.silver_demographics(raw["erp_cust_az12"], as_date(as_of)),
        "erp_loc_a101": silver_plans.silver_locations(raw["erp_loc_a101"])})
