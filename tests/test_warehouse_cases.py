"""Worked examples through the silver, gold and analysis plans.

Every table here is built in the test from a few made-up rows, with the
expected values derived by hand from the business rules.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from goldleaf.plans import analytics, quality, reports
from goldleaf.plans.silver import silver_products, silver_sales
from goldleaf.plans.star import dim_products, fact_sales
from goldleaf.operators import Numbered, lookup_join
from tests.conftest import as_bag

D = dt.date
FACT_SCHEMA = ("order_number string, product_key long, customer_key long, order_date date, shipping_date date, "
               "due_date date, sales_amount int, quantity int, price int")
CUSTOMER_SCHEMA = ("customer_key long, customer_id long, customer_number string, first_name string, "
                   "last_name string, country string, marital_status string, gender string, birthdate date, "
                   "create_date date")
PRODUCT_SCHEMA = ("product_key long, product_id long, product_number string, product_name string, "
                  "category_id string, category string, subcategory string, maintenance string, cost int, "
                  "product_line string, start_date date")


def test_customer_report_row(spark):
    as_of = D(2020, 6, 15)
    c = spark.createDataFrame(
        [(1, 10, "CU10", "Ann", "Lee", "Chile", "Single", "Female", D(1990, 6, 16), D(2018, 1, 1))],
        CUSTOMER_SCHEMA)
    f = spark.createDataFrame([
        ("A", 1, 1, D(2019, 1, 31), None, None, 3000, 1, 3000),
        ("B", 2, 1, D(2020, 2, 29), None, None, 2001, 3, 667),
        ("C", 1, 1, None, None, None, 500, 1, 500),
    ], FACT_SCHEMA)
    row = reports.report_customers(f, c, as_of).collect()[0].asDict()
    assert row == {
        "customer_key": 1, "customer_number": "CU10", "customer_name": "Ann Lee", "age": 29,
        "age_group": "20-29", "customer_segment": "VIP", "last_order_date": D(2020, 2, 29), "recency": 3,
        "total_orders": 2, "total_sales": 5001, "total_quantity": 4, "total_products": 2, "lifespan": 12,
        "avg_order_value": 2500, "avg_monthly_spend": 416.75,
    }


def test_sales_without_dimension_rows_collapse_into_one_report_row(spark):
    c = spark.createDataFrame([], CUSTOMER_SCHEMA)
    f = spark.createDataFrame([
        ("A", None, None, D(2020, 1, 1), None, None, 10, 1, 10),
        ("B", None, None, D(2020, 5, 1), None, None, 0, 1, 0),
    ], FACT_SCHEMA)
    rows = reports.report_customers(f, c, D(2021, 1, 1)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.customer_key is None and r.customer_name == " " and r.age is None and r.age_group == "50 and above"
    assert (r.total_orders, r.total_sales, r.lifespan, r.avg_order_value) == (2, 10, 4, 5)


def test_product_report_segments_and_prices(spark):
    p = spark.createDataFrame(
        [(k, k, f"P{k}", f"name{k}", "AA_BB", "Cat", "Sub", "No", 10, "Road", D(2018, 1, 1)) for k in (1, 2, 3, 4)],
        PRODUCT_SCHEMA)
    f = spark.createDataFrame([
        ("A", 1, 1, D(2020, 1, 1), None, None, 9999, 3, 3333),
        ("B", 2, 1, D(2020, 1, 1), None, None, 10000, 4, 2500),
        ("C", 3, 2, D(2020, 1, 1), None, None, 50000, 0, None),
        ("D", 4, 2, D(2020, 1, 1), None, None, 50001, 2, 25000),
    ], FACT_SCHEMA)
    rows = {r.product_key: r for r in reports.report_products(f, p, D(2021, 1, 1)).collect()}
    assert [rows[k].product_segment for k in (1, 2, 3, 4)] == [
        "Low-Performer", "Mid-Range", "Mid-Range", "High-Performer"]
    assert [rows[k].avg_selling_price for k in (1, 2, 3, 4)] == [3333.0, 2500.0, None, 25000.5]


def test_year_over_year_skips_gaps(spark):
    p = spark.createDataFrame([(1, 1, "P1", "Tent", "AA_BB", "Cat", "Sub", "No", 10, "Road", D(2018, 1, 1))],
                              PRODUCT_SCHEMA)
    f = spark.createDataFrame([
        ("A", 1, 1, D(2018, 5, 1), None, None, 10, 1, 10),
        ("B", 1, 1, D(2020, 5, 1), None, None, 30, 1, 30),
        ("C", 1, 1, None, None, None, 99, 1, 99),
    ], FACT_SCHEMA)
    got = [r.asDict() for r in analytics.product_year_over_year(f, p).collect()]
    assert [(g["order_year"], g["avg_change"], g["py_sales"], g["py_change"]) for g in got] == [
        (2018, "Below Avg", None, "No Change"), (2020, "Above Avg", 10, "Increase")]
    assert got[1]["avg_sales"] == 20.0 and got[1]["diff_avg"] == 10.0 and got[1]["diff_py"] == 20


def test_ranked_products_keep_ties(spark):
    names = "abcdefg"
    p = spark.createDataFrame(
        [(i + 1, i + 1, f"P{i}", n, "AA_BB", "C", "S", "No", 1, "Road", D(2018, 1, 1)) for i, n in enumerate(names)],
        PRODUCT_SCHEMA)
    f = spark.createDataFrame(
        [(f"O{i}", i + 1, 1, D(2020, 1, 1), None, None, v, 1, v) for i, v in enumerate([9, 8, 7, 6, 5, 5, 4])],
        FACT_SCHEMA)
    got = [(r.product_name, r.rank_products) for r in analytics.ranked_products(f, p, 5).collect()]
    assert sorted(got) == [("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 5), ("f", 5)]
    assert [r.product_name for r in analytics.top_products(f, p, 5).collect()] == ["a", "b", "c", "d", "e"]
    assert [r.product_name for r in analytics.bottom_products(f, p, 2).collect()] == ["g", "e"]


def test_product_filed_under_two_categories_doubles_its_sales(spark):
    # Made-up product extract: one product number under two category prefixes.
    raw = spark.createDataFrame([
        (1, "AA-BB-X1", "Widget", 5, "M", dt.datetime(2019, 1, 1), None),
        (2, "CC-DD-X1", "Widget", 6, "R", dt.datetime(2019, 2, 1), None),
        (3, "AA-BB-Y2", "Gadget", None, None, dt.datetime(2019, 1, 1), None),
        (4, "AA-BB-Y2", "Gadget", 8, " t", dt.datetime(2020, 1, 1), dt.datetime(2019, 1, 1)),
    ], "prd_id long, prd_key string, prd_nm string, prd_cost int, prd_line string, "
       "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz")
    cats = spark.createDataFrame([("AA_BB", "Cat", "Sub", "Yes")], "id string, cat string, subcat string, "
                                                                    "maintenance string")
    products = silver_products(raw)
    assert {r.prd_id: (r.cat_id, r.prd_key, r.prd_cost, r.prd_line, r.prd_end_dt) for r in products.collect()} == {
        1: ("AA_BB", "X1", 5, "Mountain", None), 2: ("CC_DD", "X1", 6, "Road", None),
        3: ("AA_BB", "Y2", 0, "N/A", D(2019, 12, 31)), 4: ("AA_BB", "Y2", 8, "Touring", None)}
    dim = dim_products(products, cats)
    assert dim.rows == 3
    assert sorted((r.product_key, r.product_id, r.category) for r in dim.frame.collect()) == [
        (1, 1, "Cat"), (2, 2, None), (3, 4, "Cat")]
    sales_raw = spark.createDataFrame([("SO1", "X1", 7, 20200101, 20200105, 20200110, 10, 1, 10)],
                                      "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, "
                                      "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, "
                                      "sls_price int")
    customers = Numbered(spark.createDataFrame([(1, 7)], "customer_key long, customer_id long"), 1)
    fact = fact_sales(silver_sales(sales_raw), dim, customers)
    assert fact.count() == 2
    assert fact.agg(F.sum("sales_amount")).first()[0] == 20


def test_cohort_retention_counts_returning_customers(spark):
    f = spark.createDataFrame([
        ("A", 1, 1, D(2020, 1, 5), None, None, 10, 1, 10),
        ("B", 1, 1, D(2020, 1, 20), None, None, 10, 1, 10),
        ("C", 1, 1, D(2020, 3, 1), None, None, 10, 1, 10),
        ("D", 1, 2, D(2020, 1, 31), None, None, 10, 1, 10),
        ("E", 1, 2, None, None, None, 10, 1, 10),
        ("F", 1, 3, D(2020, 2, 1), None, None, 10, 1, 10),
        ("G", 1, None, D(2019, 1, 1), None, None, 10, 1, 10),
    ], FACT_SCHEMA)
    got = [tuple(r) for r in analytics.cohort_retention(f).collect()]
    assert got == [
        (D(2020, 1, 1), 0, 2, 2, 1.0),
        (D(2020, 1, 1), 2, 1, 2, 0.5),
        (D(2020, 2, 1), 0, 1, 1, 1.0),
    ]


def test_country_month_sales_count_each_buyer_once(spark):
    c = spark.createDataFrame([
        (1, 10, "CU10", "A", "B", "Chile", "Single", "Female", None, None),
        (2, 11, "CU11", "C", "D", "Chile", "Single", "Male", None, None),
    ], CUSTOMER_SCHEMA)
    f = spark.createDataFrame([
        ("A", 1, 1, D(2020, 1, 5), None, None, 10, 1, 10),
        ("B", 1, 1, D(2020, 1, 6), None, None, 5, 2, 3),
        ("C", 1, 2, D(2020, 1, 7), None, None, None, 1, 10),
        ("D", 1, None, D(2020, 1, 8), None, None, 7, 1, 7),
    ], FACT_SCHEMA)
    got = [tuple(r) for r in analytics.sales_by_country_month(f, c).collect()]
    assert got == [("Chile", 2020, 1, 15, 2, 4), (None, 2020, 1, 7, 0, 1)]


def test_customer_report_as_originally_written(spark):
    as_of = D(2020, 6, 15)
    c = spark.createDataFrame(
        [(1, 10, "CU10", "Ann", "Lee", "Chile", "Single", "Female", D(1990, 6, 16), D(2018, 1, 1))],
        CUSTOMER_SCHEMA)
    f = spark.createDataFrame([
        ("A", 1, 1, D(2019, 1, 31), None, None, 3000, 1, 3000),
        ("B", 2, 1, D(2020, 2, 29), None, None, 2001, 3, 667),
        ("C", 1, 1, None, None, None, 500, 1, 500),
    ], FACT_SCHEMA)
    report = reports.report_customers(f, c, as_of, as_written=True)
    assert len(report.columns) == 14 and "total_products" not in report.columns
    row = report.collect()[0]
    assert row.lifespan == 2 and row.avg_monthly_spend == 416.75
    assert row.customer_name == "Ann" + " " * 47 + " " + "Lee" + " " * 47


def test_gender_fallback_as_originally_written(spark):
    from goldleaf.functions import prefer_source

    df = spark.createDataFrame([("N/A", "Female"), ("Male", "Female")], "p string, f string")
    assert [r[0] for r in df.select(prefer_source("p", "f", as_written=True)).collect()] == ["N/A", "Male"]


def test_facts_without_a_dimension_row_are_listed(spark, monkeypatch):
    fact = spark.createDataFrame([("a", 1, 1), ("b", 2, 9), ("b", 2, 9), ("c", 8, 1), ("d", None, 1), ("e", 8, None)],
                                 "order_number string, product_key long, customer_key long")
    people = spark.createDataFrame([(1, "Ann"), (2, "Bo")], "customer_key long, first_name string")
    goods = spark.createDataFrame([(1, "tent"), (2, "rope")], "product_key long, product_name string")
    found = quality.check_orphans(fact, people, goods)
    assert as_bag(found.collect()) == as_bag([
        ("b", 2, 9, None, "rope"), ("b", 2, 9, None, "rope"), ("c", 8, 1, "Ann", None), ("d", None, 1, "Ann", None),
        ("e", 8, None, None, None)])

    joined = []
    monkeypatch.setattr(quality, "lookup_join", lambda left, *args, **kwargs: joined.append(left) or lookup_join(left, *args, **kwargs))
    assert quality.check_orphans(fact.where("order_number = 'a'"), people, goods).count() == 0
    assert len(joined) == 2  # only the orphans meet the dimensions, not every fact
