"""Customer versions, incremental refreshes, subtotals and sketches against worked or brute-force results."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from goldleaf.jobs import loads
from goldleaf.jobs.inputs import bronze, star
from goldleaf.plans import estimates, increments, profiling
from goldleaf.plans.history import customer_history
from goldleaf.plans.loads import Warehouse
from goldleaf.plans.silver import silver_customers, silver_sales
from goldleaf.sources.store import LayerStore
from tests.conftest import as_bag, table_dir

D = dt.date
RECORDS = "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"


def test_versions_of_a_customer(spark):
    rows = [
        (1, "CU1", " Ann", "Lee", "S", "F", D(2020, 1, 1)),
        (1, "CU1", "Ann ", "Lee", "s ", "f", D(2020, 3, 1)),  # the same once cleansed
        (1, "CU1", "Ann", "Ray", "M", "F", D(2021, 5, 9)),
        (1, "CU1", "Zoe", "Ray", "M", "F", D(2021, 5, 9)),  # the same day: the first name in order counts
        (1, "CU1", "Ann", "Lee", "M", None, None),
        (2, "CU2", None, None, None, None, D(2022, 2, 2)),
        (2, "CU2", None, None, None, None, D(2023, 2, 2)),
        (None, "CU3", "No", "Id", "S", "M", D(2022, 2, 2)),
    ]
    found = customer_history(spark.createDataFrame(rows + rows[:2], RECORDS)).collect()
    assert as_bag(found) == as_bag([
        (1, 1, "CU1", "Ann", "Lee", "Single", "Female", D(2020, 1, 1), D(2021, 5, 8), False),
        (1, 2, "CU1", "Ann", "Ray", "Married", "Female", D(2021, 5, 9), None, False),
        (1, 3, "CU1", "Ann", "Lee", "Married", "N/A", None, None, True),
        (2, 1, "CU2", None, None, "N/A", "N/A", D(2022, 2, 2), None, True),
    ])


def test_current_versions_are_the_customer_table(spark):
    records = bronze(spark, table_dir("odd"), "crm_cust_info")
    current = customer_history(records).where("is_current").drop("version", "valid_from", "valid_to", "is_current")
    assert as_bag(current.collect()) == as_bag(silver_customers(records).drop("cst_create_date").collect())


def readable(fact, customers, products):
    """The fact with its dimension rows instead of their numbers."""
    joined = fact.join(customers, "customer_key", "left").join(products, "product_key", "left")
    return as_bag(joined.drop("customer_key", "product_key").select(*sorted(set(joined.columns) - {"customer_key", "product_key"})).collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_an_increment_ends_where_a_full_refresh_would(spark, tmp_path, scale, monkeypatch):
    folder, root = table_dir(scale), str(tmp_path)
    write, stopped = LayerStore.write_table, []

    def stop_once(self, run_id, layer, name, *args, **kwargs):
        if name == "fact_sales" and self.committed_run("gold") and not stopped:
            stopped.append(run_id)
            raise RuntimeError("stopped half-way")
        return write(self, run_id, layer, name, *args, **kwargs)

    monkeypatch.setattr(LayerStore, "write_table", stop_once)
    with pytest.raises(RuntimeError):
        loads.refresh_increment(spark, folder, warehouse_dir=root)
    found = {r[0]: (r[1], r[2]) for r in loads.refresh_increment(spark, folder, warehouse_dir=root).collect()}
    run = LayerStore(spark, root).committed_run("gold")
    again = {r[0]: (r[1], r[2]) for r in loads.refresh_increment(spark, folder, warehouse_dir=root).collect()}
    assert again == found and LayerStore(spark, root).committed_run("gold") == run  # applied already

    tables = Warehouse(spark, root).tables("gold", ["fact_sales", "dim_customers", "dim_products"])
    full = star(spark, folder)
    assert {name: table.count() for name, table in tables.items()} == {name: after for name, (_, after) in found.items()}
    assert all(before <= after for before, after in found.values())
    assert tables["dim_customers"].select("customer_key").distinct().count() == found["dim_customers"][1]
    assert readable(*tables.values()) == readable(full.fact_sales, full.dim_customers, full.dim_products)
    assert as_bag(tables["dim_customers"].drop("customer_key").collect()) == as_bag(full.dim_customers.drop("customer_key").collect())


def test_deliveries_differ_by_repeats(spark):
    a, b = (spark.createDataFrame([(1,)] * n, "x int") for n in (2, 3))
    assert increments.fingerprint(a) != increments.fingerprint(b)


def test_sketches_stay_within_their_errors(spark):
    lines = silver_sales(bronze(spark, table_dir("sf0.01"), "crm_sales_details")).cache()
    orders, buyers = defaultdict(lambda: [None, None]), defaultdict(set)
    for r in lines.collect():
        order = orders[r["sls_ord_num"]]
        if r["sls_sales"] is not None:
            order[0] = (order[0] or 0) + r["sls_sales"]
        if r["sls_order_dt"] is not None:
            order[1] = min(order[1] or r["sls_order_dt"], r["sls_order_dt"])
            buyers[r["sls_order_dt"].replace(day=1)].add(r["sls_cust_id"])
    values = defaultdict(list)
    for value, day in orders.values():
        if value is not None and day is not None:
            values[day.year, day.month].append(value)
            values[day.year, None].append(value)
    rows = estimates.order_value_percentiles(lines).collect()
    assert {(r["order_year"], r["order_month"]): r["total_orders"] for r in rows} == {k: len(v) for k, v in values.items()}
    for r in rows:
        own = values[r["order_year"], r["order_month"]]
        for share in (50, 90, 99):
            value = r[f"p{share}"]
            assert value in own
            assert sum(v <= value for v in own) >= (share / 100 - 0.01) * len(own)
            assert sum(v < value for v in own) <= (share / 100 + 0.01) * len(own)

    summaries = estimates.daily_buyers(lines).cache()
    found = {(r[0], r[1]): r[2] for r in estimates.buyers_in_any_period(summaries).collect()}
    months = sorted(buyers)
    assert set(found) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), estimate in found.items():
        exact = len(set().union(*(buyers[m] for m in months if a <= m <= b)))
        assert abs(estimate - exact) <= 0.05 * exact
    day = lines.where(F.col("sls_order_dt") == D(2023, 12, 5)).select("sls_cust_id").distinct().count()
    assert abs(estimates.buyers_between(summaries, D(2023, 12, 5), D(2023, 12, 5)).first()[0] - day) <= 0.05 * day


def test_mapping_audit_pairs_each_value_with_its_standard(spark):
    genders = spark.createDataFrame([(" F",), ("male",), ("male",), ("x",), (None,)], "gen string")
    countries = spark.createDataFrame([("DE",), (" usa",), ("France",), ("",), (None,)], "cntry string")
    assert as_bag(profiling.mapping_audit(genders, countries).collect()) == as_bag([
        ("gen", " F", "Female"), ("gen", "male", "Male"), ("gen", "x", "N/A"), ("gen", None, "N/A"),
        ("cntry", "DE", "Germany"), ("cntry", " usa", "United States"), ("cntry", "France", "France"),
        ("cntry", "", "N/A"), ("cntry", None, "N/A")])


LINES = ("sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt int, sls_ship_dt int, sls_due_dt int, "
         "sls_sales int, sls_quantity int, sls_price int")


@pytest.fixture
def deliver(spark, tmp_path):
    """Merges made-up records of customer ids, orders of (number, customer) and locations of (number, country)."""
    warehouse = Warehouse(spark, str(tmp_path))
    products = spark.createDataFrame([(7, "C", "P", "p", 1, "Road", D(2020, 1, 1), None)], "prd_id long, cat_id string, prd_key string, prd_nm string, "
                                     "prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date")

    def merged(ids, orders, locations=()):
        customers = spark.createDataFrame([(i, f"CU{i}", "Ann", "Lee", "S", "F", D(2020, 1, 1)) for i in ids], RECORDS)
        lines = spark.createDataFrame([(number, "P", customer, 20210101, None, None, 4, 2, 2) for number, customer in orders], LINES)
        read = spark.sparkContext.accumulator(0)
        counted = F.udf(lambda: read.add(1) or True, "boolean").asNondeterministic()
        increments.apply_delivery(warehouse, customers, lines.where(counted()), {
            "silver_products": products, "silver_categories": spark.createDataFrame([], "id string, cat string, subcat string, maintenance string"),
            "silver_demographics": spark.createDataFrame([], "cid string, bdate date, gen string"),
            "silver_locations": spark.createDataFrame(list(locations), "cid string, cntry string")})
        people = {(r["customer_id"], r["country"]): r["customer_key"] for r in warehouse.table("gold", "dim_customers").collect()}
        return people, as_bag(warehouse.table("gold", "fact_sales").select("order_number", "customer_key").collect()), read.value

    merged.warehouse = warehouse
    return merged


def test_a_delivery_is_read_once_and_kept_where_it_was_written(deliver):
    assert deliver([1, 2], [("A", 1), ("A", 1), ("B", 3)])[2] == 3
    assert deliver([3], [("C", 2), ("D", None)])[2] == 2
    run = deliver.warehouse.store.committed_run("gold")
    assert deliver.warehouse.table(increments.LAYER, "sales_lines", run).count() == 2
    deliver([3], [("C", 2), ("D", None)])  # in already
    assert deliver.warehouse.store.committed_run("gold") == run


def test_customers_keep_their_keys_as_their_rows_change(deliver):
    people, sales, _ = deliver([1, 2, 4, None], [("A", 1), ("A", 1), ("B", 2), ("C", 3), ("D", None)], [("CU1", "X"), ("CU1", "Y"), ("CU4", "X")])
    assert people == {(1, "X"): 1, (1, "Y"): 2, (2, None): 3, (4, "X"): 4}
    assert sales == as_bag([("A", 1), ("A", 1), ("A", 2), ("A", 2), ("B", 3), ("C", None), ("D", None)])
    people, sales, _ = deliver([1, 3, 4, 5], [("E", 4)], [("CU1", "Z"), ("CU4", "U"), ("CU4", "V"), ("CU3", "U")])
    assert people == {(1, "Z"): 1, (2, None): 3, (3, "U"): 5, (4, "U"): 4, (4, "V"): 6, (5, None): 7}
    assert sales == as_bag([("A", 1), ("A", 1), ("B", 3), ("C", 5), ("D", None), ("E", 4), ("E", 6)])
    assert deliver([], [])[:2] == (people, sales)


def test_a_warehouse_whose_last_run_holds_all_rows_is_continued(deliver, spark):
    deliver([1], [("A", 1), ("B", 2)])
    store = deliver.warehouse.store
    run = store.committed_run(increments.LAYER)
    noted = [tuple(r)[:3] for r in deliver.warehouse.table(increments.LAYER, "deliveries", run).collect()]
    store.write_table(run, increments.LAYER, "deliveries", lambda: spark.createDataFrame(noted, "delivery string, table_name string, row_count bigint"))
    deliver([1], [("A", 1), ("B", 2)])
    assert store.committed_run(increments.LAYER) == run
    assert deliver([2], [])[1] == as_bag([("A", 1), ("B", 2)])
    assert deliver([3], [("C", 3)])[1] == as_bag([("A", 1), ("B", 2), ("C", 3)])
