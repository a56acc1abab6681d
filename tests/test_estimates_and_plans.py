"""Estimate accuracy against exact counts, and the shape of physical plans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from goldleaf.jobs import analytics, layers, profiling, quality
from goldleaf.plans import estimates
from goldleaf.plans.silver import silver_sales
from goldleaf.sources.extracts import read_bronze
from tests.conftest import table_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_buyer_estimates_within_five_percent(spark):
    folder = table_dir("sf0.01")
    estimated = {(r.order_year, r.order_month): r.approx_customers
                 for r in profiling.approx_monthly_buyers(spark, folder).collect()}
    lines = silver_sales(read_bronze(spark, folder, ["crm_sales_details"])["crm_sales_details"])
    exact = {(r.y, r.m): r.n for r in lines.where(F.col("sls_order_dt").isNotNull()).groupBy(
        F.year("sls_order_dt").alias("y"), F.month("sls_order_dt").alias("m")).agg(
        F.count_distinct("sls_cust_id").alias("n")).collect()}
    assert set(estimated) == set(exact)
    assert all(abs(estimated[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_product_reach_estimates_within_five_percent(spark):
    folder = table_dir("sf0.01")
    estimated = {r.sls_prd_key: r.approx_customers for r in profiling.approx_product_reach(spark, folder).collect()}
    raw = read_bronze(spark, folder, ["crm_sales_details"])["crm_sales_details"]
    exact = {r.sls_prd_key: r.n for r in raw.groupBy("sls_prd_key").agg(
        F.count_distinct("sls_cust_id").alias("n")).collect()}
    assert set(estimated) == set(exact)
    assert all(abs(estimated[k] - exact[k]) <= 0.05 * max(exact[k], 1) for k in exact)


def test_product_reach_keeps_small_sketches_for_few_buyers(spark):
    lines = spark.range(3000).selectExpr("concat('p', id % 1000) as sls_prd_key", "if(id % 1000 = 0, null, id) as sls_cust_id")
    reach = estimates.approx_product_reach(lines)
    assert {r[0]: r[1] for r in reach.collect()} == {f"p{i}": 3.0 if i else 0.0 for i in range(1000)}
    assert "approx_count_distinct" not in plan_of(reach)  # its sketches have their full size from the first buyer on


@pytest.mark.parametrize("job", [
    analytics.report_customers, analytics.report_products, analytics.key_metrics,
    quality.run_silver_checks, profiling.profile_sources, layers.fact_sales,
])
def test_plans_stay_in_the_jvm(spark, job):
    plan = plan_of(job(spark, table_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = plan_of(profiling.lookup_order(spark, table_dir("sf0.001")))
    assert "StringStartsWith(sls_ord_num,SO00000043000)" in plan
    total = plan_of(analytics.total_quantity(spark, table_dir("sf0.001")))
    sales_scans = [line for line in total.splitlines() if "crm_sales_details" in line and "ReadSchema" in line]
    assert sales_scans and all("sls_ship_dt" not in line and "sls_due_dt" not in line for line in sales_scans)


def test_latest_record_is_cut_before_the_shuffle(spark):
    plan = plan_of(layers.silver_customers(spark, table_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_dimensions_are_not_gathered_into_one_task(spark):
    plan = plan_of(layers.dim_customers(spark, table_dir("sf0.001")))
    assert "SinglePartition" not in plan
    assert "Window [row_number" not in plan


def test_small_lookups_are_broadcast(spark):
    plan = plan_of(layers.fact_sales(spark, table_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan


def test_plain_measures_number_no_dimension(spark, monkeypatch):
    def refuse(*args, **kwargs):
        raise AssertionError("a dimension was numbered")

    monkeypatch.setattr("goldleaf.plans.star.dense_key", refuse)
    for measure in (analytics.total_sales, analytics.order_count, analytics.cumulative_sales):
        assert measure(spark, table_dir("sf0.001")).count() > 0


def test_basket_search_stays_in_tables(spark):
    plan = plan_of(analytics.frequent_baskets(spark, table_dir("sf0.001"), min_orders=1))
    assert "parquet" in plan and "ExistingRDD" not in plan


def test_cube_lines_are_not_copied_per_level(spark):
    plan = plan_of(analytics.sales_cube(spark, table_dir("sf0.001")))
    assert "Expand" in plan and "order_number" not in "".join(line for line in plan.splitlines() if "Expand" in line)
