"""Reports over a fact whose customers are too many to be broadcast."""

from __future__ import annotations

import datetime as dt

import pytest

from goldleaf.operators import Numbered, joins
from goldleaf.plans import reports, star
from tests.conftest import as_bag

D = dt.date
LINES = ("sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
         "sls_sales int, sls_quantity int, sls_price int")


@pytest.fixture
def schema(spark, monkeypatch):
    """Made-up lines: a customer with most of them, one listed twice, unknown ones that share an order, repeats and gaps."""
    lines = [(f"O{i % 40}", "PQR"[i % 3], 1, D(2021, 1 + i % 12, 1), None, None, i, 1 + i % 2, i) for i in range(400)]
    lines += [("A", "P", 2, D(2021, 1, 1), None, None, 10, 1, 10), ("A", "P", 2, D(2021, 1, 1), None, None, 10, 1, 10),
              ("B", "Q", 3, D(2021, 2, 1), None, None, None, 0, 7), (None, None, 3, D(2022, 2, 1), None, None, 5, None, 5),
              ("C", "P", 98, D(2021, 3, 1), None, None, 4, 2, 2), ("C", "P", 99, D(2021, 4, 1), None, None, 4, 2, 2),
              ("C", "X", None, D(2021, 5, 1), None, None, 9, 3, 3), ("D", "Q", 2, None, None, None, 1, 1, 1)]
    customers = spark.createDataFrame(
        [(1, 1, "one", "A", "B", None), (2, 2, "two", None, "C", None), (3, 2, "two", "D", "C", None), (4, 3, "three", "E", None, D(1990, 1, 1))],
        "customer_key long, customer_id long, customer_number string, first_name string, last_name string, birthdate date")
    products = spark.createDataFrame(
        [(1, "P", "p", "c", "s", 1), (2, "Q", "q", "c", "s", 2), (3, "R", "r", None, None, 3), (4, "P", "p2", "d", "s", 4)],
        "product_key long, product_number string, product_name string, category string, subcategory string, cost int")
    built = star.StarSchema(Numbered(customers, 4), Numbered(products, 4), None, spark.createDataFrame(lines, LINES).repartition(4))
    expected = star.fact_sales(built.lines, built.products, built.customers)
    monkeypatch.setattr(joins, "is_small", lambda *_, **__: False)
    monkeypatch.setattr(star, "is_small", lambda *_, **__: False)
    monkeypatch.setattr(joins.hot_keys, "__defaults__", (0.5, 1.0, 17))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for large tables
    yield built, expected
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def exchanges_of_lines(report) -> int:
    """Shuffles by order number."""
    plan = report._jdf.queryExecution().executedPlan().toString().splitlines()
    return sum("Exchange hashpartitioning" in line and "order_number" in line for line in plan)


def test_customers_are_reported_where_their_lines_lie(schema):
    built, expected = schema
    report = reports.report_customers(built.dealt_fact, built.dim_customers, D(2025, 1, 1))
    # Only lines of unknown customers, and of those dealt over several tasks, are moved to compare orders.
    assert exchanges_of_lines(report) == 1
    plain = reports.report_customers(expected, built.dim_customers, D(2025, 1, 1))
    assert report.schema == plain.schema and as_bag(report.collect()) == as_bag(plain.collect())


def test_products_are_reported_where_the_lines_of_customers_lie(schema):
    built, expected = schema
    report = reports.report_products(built.dealt_fact, built.dim_products, D(2025, 1, 1))
    plain = reports.report_products(expected, built.dim_products, D(2025, 1, 1))
    assert report.schema == plain.schema and as_bag(report.collect()) == as_bag(plain.collect())
    assert "Expand" not in report._jdf.queryExecution().executedPlan().toString()


def test_lines_counted_in_place_are_dealt_over_tasks_that_grow_with_the_customers(schema, monkeypatch):
    built, _ = schema
    assert built.dealt_fact.rdd.getNumPartitions() == 8  # all of spark.sql.shuffle.partitions, however small
    monkeypatch.setattr(joins, "COUNTED_KEYS_PER_TASK", 0.1)
    assert built.dealt_fact.rdd.getNumPartitions() == 40
    # Orders of a product are counted without the customers, so their lines are not dealt this way.
    orders = built.dealt_fact.select("product_key", "order_number").distinct()
    assert "hashpartitioning(sls_cust_id" in built.dealt_fact._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(sls_cust_id" not in orders._jdf.queryExecution().executedPlan().toString()
