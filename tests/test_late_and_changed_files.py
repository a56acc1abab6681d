"""Late, replaced and half-written files; changed extracts; one run for readers and writers."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from goldleaf.operators.joins import hot_keys
from goldleaf.plans import reports
from goldleaf.plans.loads import Warehouse
from goldleaf.sources.schemas import RAW_SCHEMAS
from goldleaf.sources.store import LayerStore
from tests.conftest import table_dir

AS_OF = dt.date(2025, 1, 1)


def write_lines(folder, name: str, first: int, count: int) -> None:
    table = pq.read_table(f"{table_dir('sf0.001')}/crm_sales_details.parquet")
    pq.write_table(table.slice(first, count), folder / name)


def test_readers_keep_to_one_run_until_told_otherwise(spark, tmp_path):
    small, large = tmp_path / "small", tmp_path / "large"
    for folder, customers in ((small, 10), (large, 200)):
        folder.mkdir()
        for name in RAW_SCHEMAS:
            table = pq.read_table(f"{table_dir('sf0.001')}/{name}.parquet")
            pq.write_table(table.slice(0, customers) if name == "crm_cust_info" else table, folder / f"{name}.parquet")
    writer, reader = (Warehouse(spark, str(tmp_path / "warehouse")) for _ in range(2))
    writer.refresh(str(small), AS_OF)
    fact = reader.table("gold", "fact_sales")
    writer.refresh(str(large), AS_OF)
    customers = reader.table("gold", "dim_customers")
    assert customers.count() <= 20
    linked = fact.where("customer_key is not null")
    assert linked.join(customers, "customer_key", "left_anti").count() == 0
    reader.see_latest()
    assert reader.table("gold", "dim_customers").count() > 100


def test_changed_extracts_start_anew_and_resumed_runs_keep_their_time(spark, tmp_path, monkeypatch):
    source = tmp_path / "extracts"
    source.mkdir()
    for name in RAW_SCHEMAS:
        pq.write_table(pq.read_table(f"{table_dir('sf0.001')}/{name}.parquet"), source / f"{name}.parquet")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def stop(self, *args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "build_star_schema", stop)
        for _ in range(2):
            with pytest.raises(RuntimeError):
                warehouse.refresh(str(source), AS_OF)
    runs = [r[0] for r in warehouse.store.audit().select("run_id").distinct().collect()]
    assert len(runs) == 2 and len({r.split("-")[0] for r in runs}) == 1
    customers = pq.read_table(source / "crm_cust_info.parquet")
    pq.write_table(customers.slice(0, 10), source / "crm_cust_info.parquet")
    _, loads = warehouse.refresh(str(source), AS_OF)
    assert {x.table_name: x.rows_written for x in loads}["crm_cust_info"] == 10
    stamps = {r[0] for name in ("silver_customers", "silver_sales")
              for r in warehouse.table("silver", name).select("dwh_create_date").distinct().collect()}
    assert len(stamps) == 1
    years = [d for d in os.listdir(warehouse.store.table_path(warehouse.store.committed_run("gold"), "gold", "fact_sales"))
             if d.startswith("order_year")]
    files = [f for y in years for f in os.listdir(os.path.join(
        warehouse.store.table_path(warehouse.store.committed_run("gold"), "gold", "fact_sales"), y)) if f.endswith(".parquet")]
    assert len(files) <= len(years) + 2


def test_long_errors_are_kept_whole(spark, tmp_path):
    store = LayerStore(spark, str(tmp_path))

    def fail():
        raise ValueError("x" * 9000)

    with pytest.raises(ValueError):
        store.write_table("run", "bronze", "t", fail)
    assert store.audit("run").first()["error"] == "x" * 9000


def test_every_key_above_the_share_is_hot(spark):
    rows = spark.range(400 * 300).selectExpr("id % 400 as k")
    assert len(hot_keys(rows, "k", fraction=1.0)) == 400


def test_recency_and_mean_price_follow_their_formulas(spark):
    fact = spark.createDataFrame(
        [("o1", 1, 1, dt.date(2025, 3, 15), None, None, 41, 20, 2), ("o2", 1, 1, dt.date(2025, 3, 15), None, None, 2, 1, 2)],
        "order_number string, product_key long, customer_key long, order_date date, shipping_date date, due_date date, "
        "sales_amount int, quantity int, price int")
    people = spark.createDataFrame([(1, "c", "A", "B", None)],
                                   "customer_key long, customer_number string, first_name string, last_name string, birthdate date")
    goods = spark.createDataFrame([(1, "p", "c", "s", 1)], "product_key long, product_name string, category string, subcategory string, cost int")
    assert reports.report_customers(fact, people, AS_OF).first()["recency"] == -3
    row = reports.report_products(fact, goods, AS_OF).first()
    assert (row["recency_in_months"], row["avg_selling_price"]) == (-3, 2.0)  # mean of 2.05 and 2
