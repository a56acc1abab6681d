"""Forecasts against what happened later, and sales linked to the versions of their time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from goldleaf.jobs import analytics, loads
from goldleaf.jobs.inputs import bronze
from goldleaf.operators import Numbered, joins
from goldleaf.plans.forecasts import forecast_category_sales, predict_next_buyers
from goldleaf.plans.history import sales_of_their_time
from goldleaf.plans.loads import Warehouse
from goldleaf.plans.silver import silver_sales
from tests.conftest import as_bag, table_dir

D = dt.date
LINES = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_sales int, sls_quantity int"


@pytest.mark.parametrize("limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_lines_meet_the_versions_of_their_time(spark, limit, monkeypatch):
    monkeypatch.setattr(joins.lookup_join, "__defaults__",
                        tuple(limit if d == joins.BROADCAST_LIMIT_BYTES else d for d in joins.lookup_join.__defaults__))
    products = spark.createDataFrame(
        [("P", 1, 10, "Bikes", D(2020, 1, 1), D(2020, 12, 31)), ("P", 2, 12, "Bikes", D(2021, 1, 1), None), ("P", 3, 9, None, D(2021, 6, 1), None)],
        "prd_key string, prd_id long, prd_cost int, category string, prd_start_dt date, prd_end_dt date")
    customers = spark.createDataFrame(
        [(7, 1, "Single", D(2020, 6, 1), D(2021, 2, 28)), (7, 2, "Married", D(2021, 3, 1), None), (8, 1, "N/A", None, None)],
        "customer_id long, version int, marital_status string, valid_from date, valid_to date")
    lines = [("a", "P", 7, D(2020, 1, 1), 10, 1), ("b", "P", 7, D(2020, 12, 31), 10, 1), ("c", "P", 7, D(2021, 3, 1), 10, 1),
             ("d", "P", 8, D(2021, 6, 1), None, 1), ("e", "P", 7, None, 10, 1), ("f", "Q", 9, D(2019, 1, 1), 10, 1), ("f", "Q", 9, D(2019, 1, 1), 10, 1)]
    found = sales_of_their_time(spark.createDataFrame(lines, LINES), Numbered(products, 3), Numbered(customers, 3))
    assert as_bag(found.select("order_number", "product_id", "category", "unit_cost", "customer_version", "marital_status").collect()) == as_bag([
        ("a", 1, "Bikes", 10, 1, "Single"), ("b", 1, "Bikes", 10, 1, "Single"), ("c", 2, "Bikes", 12, 2, "Married"),
        ("d", 2, "Bikes", 12, 1, "N/A"), ("d", 3, None, 9, 1, "N/A"), ("e", None, None, None, None, None),
        ("f", None, None, None, None, None), ("f", None, None, None, None, None)])


def test_history_is_published_together(spark, tmp_path):
    folder = table_dir("odd")
    found = loads.build_history_schema(spark, folder, warehouse_dir=str(tmp_path))
    tables = Warehouse(spark, str(tmp_path)).tables("history", ["linked_sales", "product_versions", "customer_versions"])
    assert tables["linked_sales"].count() == found.count() >= bronze(spark, folder, "crm_sales_details").count()
    assert tables["product_versions"].count() == bronze(spark, folder, "crm_prd_info").count()
    known = tables["customer_versions"].select("customer_id").distinct()
    unmatched = found.where("customer_version is null and order_date is not null").join(known, "customer_id", "left_semi")
    assert unmatched.count() == 0


def test_forecast_beats_last_year_and_ignores_what_comes_later(spark):
    s = analytics.star(spark, table_dir("sf0.01"))
    fact, products = s.fact_sales.cache(), s.dim_products.cache()
    cutoff = D(2024, 1, 1)
    rows = {(r["category"], r["month"]): r for r in forecast_category_sales(fact, products, cutoff).collect()}
    year_before = {(r["category"], r["month"]): r["actual_sales"] for r in forecast_category_sales(fact, products, D(2023, 1, 1)).collect()}
    assert len(rows) == 12 * len({category for category, _ in rows})
    error = sum(abs(r["forecast_sales"] - r["actual_sales"]) for r in rows.values())
    repeated = sum(abs(year_before.get((c, m.replace(year=2023)), 0) - r["actual_sales"]) for (c, m), r in rows.items())
    print("forecast error", error, "repeating last year", repeated)
    assert error < repeated
    earlier = forecast_category_sales(fact.where(F.col("order_date") < cutoff), products, cutoff).collect()
    assert {(r["category"], r["month"]): r["forecast_sales"] for r in earlier} == {k: r["forecast_sales"] for k, r in rows.items()}
    assert forecast_category_sales(fact.limit(0), products, cutoff).count() == 0


def test_likely_buyers_score_higher(spark):
    sales, cutoff = silver_sales(bronze(spark, table_dir("sf0.01"), "crm_sales_details")).cache(), D(2024, 10, 1)
    found = predict_next_buyers(sales, cutoff).toPandas()
    assert found.customer_id.is_unique and found.score.between(0, 1).all() and found.bought_again.notna().all()
    again, ranks = found.bought_again.astype(bool), found.score.rank()
    pairs = int(again.sum()) * int((~again).sum())
    better = (ranks[again].sum() - again.sum() * (again.sum() + 1) / 2) / pairs
    print("pairs in order", better, "mean score", found.score.mean(), "share that bought", again.mean())
    assert better > 0.6
    earlier = predict_next_buyers(sales.where(F.col("sls_order_dt") < cutoff), cutoff).toPandas()
    assert dict(zip(earlier.customer_id, earlier.score)) == dict(zip(found.customer_id, found.score)) and not earlier.bought_again.any()
    assert predict_next_buyers(sales.limit(0), cutoff).count() == 0


def test_forecast_reads_the_fact_once(spark):
    fact = spark.createDataFrame([(1, D(2023, 5, 1), 10), (1, D(2024, 5, 1), 12)], "product_key long, order_date date, sales_amount int")
    products = spark.createDataFrame([(1, "Bikes")], "product_key long, category string")
    found = forecast_category_sales(fact, products, D(2024, 1, 1))
    assert found.where("month = '2024-05-01'").select("forecast_sales", "actual_sales").collect() == [(10.0, 12)]
    assert "sales_amount" not in found._jdf.queryExecution().executedPlan().toString()
