"""The dashboard's figures against the same measures taken one by one."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from goldleaf.jobs import loads
from goldleaf.plans import analytics
from goldleaf.plans.loads import Warehouse
from tests.conftest import as_bag, table_dir


def test_figures_come_from_the_run_published_with_them(spark, tmp_path):
    found = loads.publish_dashboard(spark, table_dir("odd"), warehouse_dir=str(tmp_path))
    assert found.dtypes == [("panel", "string"), ("month", "date"), ("item", "string"), ("value", "double")]
    warehouse = Warehouse(spark, str(tmp_path))
    assert as_bag(warehouse.table("dashboards", "dashboard_figures").collect()) == as_bag(found.collect())
    fact, products, customers = warehouse.tables("gold", ["fact_sales", "dim_products", "dim_customers"]).values()

    panels = defaultdict(list)
    for panel, month, item, value in found.collect():
        assert (month is None) == (panel != "monthly sales")
        panels[panel].append((month, item, value) if month else (item, value))
    categories = {r["product_key"]: r["category"] for r in products.collect()}
    countries = {r["customer_key"]: r["country"] for r in customers.collect()}
    monthly, by_country = {}, {}
    for r in fact.collect():
        cells = [(by_country, (countries.get(r["customer_key"]),))]
        if r["order_date"]:
            cells.append((monthly, (r["order_date"].replace(day=1), categories.get(r["product_key"]))))
        for sums, key in cells:
            amounts = [v for v in (sums.get(key), r["sales_amount"]) if v is not None]
            sums[key] = float(sum(amounts)) if amounts else None
    assert as_bag(panels["monthly sales"]) == as_bag([(*k, v) for k, v in monthly.items()])
    assert as_bag(panels["country sales"]) == as_bag([(*k, v) for k, v in by_country.items()])
    assert {name for name, _ in panels["metrics"]} == {"Total Sales", "Average Price", "Total Customers"}
    assert as_bag(panels["top products"]) == as_bag([(r[0], float(r[1])) for r in analytics.top_products(fact, products).collect()])
    assert len(panels["top customers"]) == 5 and sum(v for _, v in panels["gender"]) == customers.count()


def test_only_the_measures_asked_for_are_computed(spark):
    fact = spark.createDataFrame([("a", 1, 2, 3)], "order_number string, sales_amount int, quantity int, price int")
    products, customers = spark.createDataFrame([("p",)], "product_name string"), spark.range(2)
    some = analytics.key_metrics(fact, products, customers, ["Total Sales", "Total Customers"])
    assert as_bag(some.collect()) == [("Total Customers", 2.0), ("Total Sales", 1.0)]
    assert "order_number" not in some._jdf.queryExecution().optimizedPlan().toString().replace("LogicalRDD [order_number", "")
    assert analytics.key_metrics(fact, products, customers).count() == 6


def test_month_labels_are_written_once_per_month(spark):
    rows = [(dt.date(2021, 3, day), 1, day, 1) for day in (1, 2, 31)] + [(dt.date(2020, 12, 31), None, 5, 1), (None, 1, 7, 1)]
    fact = spark.createDataFrame(rows, "order_date date, customer_key long, sales_amount int, quantity int")
    found = analytics.sales_by_month_label(fact)
    assert [tuple(r) for r in found.collect()] == [("2020-12", 5, 0, 1), ("2021-03", 34, 1, 3)]
    grouping = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert grouping and not any("date_format" in line for line in grouping)
