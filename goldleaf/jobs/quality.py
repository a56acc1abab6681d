"""Jobs for the data-quality checks, from the raw extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from goldleaf.jobs.inputs import bronze, customer_dimension, product_dimension, silver, star
from goldleaf.plans import quality as q
from goldleaf.plans import silver as silver_plans
from goldleaf.settings import as_date, load_time
from goldleaf.sources.extracts import read_bronze

# Checks that list values for a person to judge rather than find faults.
DOMAIN_LISTINGS = frozenset({
    "domain_marital", "domain_product_line", "domain_gender", "domain_country", "domain_maintenance",
})


def _silver_table(spark: SparkSession, source_dir: str, name: str, as_of=None) -> DataFrame:
    return silver(spark, source_dir, as_of, load_time())[name]


def check_customer_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_customer_id(_silver_table(spark, source_dir, "silver_customers"))


def check_customer_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_customer_spaces(_silver_table(spark, source_dir, "silver_customers"))


def domain_marital(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.domain_marital(_silver_table(spark, source_dir, "silver_customers"))


def check_product_id(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_product_id(_silver_table(spark, source_dir, "silver_products"))


def check_product_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_product_spaces(_silver_table(spark, source_dir, "silver_products"))


def check_product_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_product_cost(_silver_table(spark, source_dir, "silver_products"))


def domain_product_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.domain_product_line(_silver_table(spark, source_dir, "silver_products"))


def check_validity_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_validity_order(_silver_table(spark, source_dir, "silver_products"))


def check_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_int_dates(bronze(spark, source_dir, "crm_sales_details"))


def check_sales_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_sales_date_order(_silver_table(spark, source_dir, "silver_sales"))


def check_sales_identity(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_sales_identity(_silver_table(spark, source_dir, "silver_sales"))


def check_birthdates(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    return q.check_birthdates(_silver_table(spark, source_dir, "silver_demographics", as_of), as_date(as_of))


def domain_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.domain_gender(_silver_table(spark, source_dir, "silver_demographics"))


def domain_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.domain_country(_silver_table(spark, source_dir, "silver_locations"))


def check_category_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_category_spaces(_silver_table(spark, source_dir, "silver_categories"))


def domain_maintenance(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.domain_maintenance(_silver_table(spark, source_dir, "silver_categories"))


def check_customer_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_customer_key(customer_dimension(spark, source_dir))


def check_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    return q.check_product_key(product_dimension(spark, source_dir))


def check_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return q.check_orphans(s.fact_sales, s.dim_customers, s.dim_products)


def silver_checks(silver_tables: dict[str, DataFrame], raw_sales: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """The sixteen silver checks by name."""
    c, p, s = silver_tables["silver_customers"], silver_tables["silver_products"], silver_tables["silver_sales"]
    d, loc, cat = (silver_tables["silver_demographics"], silver_tables["silver_locations"],
                   silver_tables["silver_categories"])
    return {
        "check_customer_id": q.check_customer_id(c),
        "check_customer_spaces": q.check_customer_spaces(c),
        "domain_marital": q.domain_marital(c),
        "check_product_id": q.check_product_id(p),
        "check_product_spaces": q.check_product_spaces(p),
        "check_product_cost": q.check_product_cost(p),
        "domain_product_line": q.domain_product_line(p),
        "check_validity_order": q.check_validity_order(p),
        "check_int_dates": q.check_int_dates(raw_sales),
        "check_sales_date_order": q.check_sales_date_order(s),
        "check_sales_identity": q.check_sales_identity(s),
        "check_birthdates": q.check_birthdates(d, as_of),
        "domain_gender": q.domain_gender(d),
        "domain_country": q.domain_country(loc),
        "check_category_spaces": q.check_category_spaces(cat),
        "domain_maintenance": q.domain_maintenance(cat),
    }


# Checks over the order lines, counted together from one scan.
LINE_CHECKS = ("check_int_dates", "check_sales_date_order", "check_sales_identity")


def run_silver_checks(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Row counts of the sixteen silver checks; domain listings are not judged."""
    day = as_date(as_of)
    raw = read_bronze(spark, source_dir)
    checks = silver_checks(silver_plans.build_silver(raw, day), raw["crm_sales_details"], day)
    others = {name: df for name, df in checks.items() if name not in LINE_CHECKS}
    return q.summarize_checks(spark, others, DOMAIN_LISTINGS, counted=q.sales_check_counts(raw["crm_sales_details"]),
                              order=list(checks))


def run_gold_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the three star-schema checks."""
    s = star(spark, source_dir)
    checks = {
        "check_customer_key": q.check_customer_key(s.dim_customers),
        "check_product_key": q.check_product_key(s.dim_products),
        "check_orphans": q.check_orphans(s.fact_sales, s.dim_customers, s.dim_products),
    }
    return q.summarize_checks(spark, checks)
