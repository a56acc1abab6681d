"""Loads: typed CSV ingest, failure isolation, atomic publish and restart."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from goldleaf.plans.loads import Warehouse
from goldleaf.sources.schemas import RAW_SCHEMAS
from goldleaf.sources.store import LayerStore
from tests.conftest import as_bag, table_dir

AS_OF = dt.date(2025, 1, 1)

# Made-up CSV extracts in the layout the source systems deliver: a header
# line, then positional fields; text may be padded or quoted.
CSV_EXTRACTS = {
    "crm_cust_info": (
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date\n"
        '1,CU1,"Ann   ",  Lee,S,F,2020-01-01\n'
        '2,CU2,,"",M ,,2021-05-06\n'
        ",CU3,Bo,Ek,,M,\n"
    ),
    "crm_prd_info": (
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt\n"
        "10,AA-BB-X1,Widget ,5,M ,2019-01-01,2018-01-01\n"
    ),
    "crm_sales_details": (
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price\n"
        "SO1,X1,1,20200101,20200105,20200110,10,2,5\n"
        "SO2,X1,2,0,20200105,20200110,,1,7\n"
    ),
    "erp_loc_a101": "cid,cntry\nCU-1,DE \nCU-2,\n",
    "erp_cust_az12": "cid,bdate,gen\nNASCU1,1990-06-16,female\nCU2,,\n",
    "erp_px_cat_g1v2": "ID,CAT,SUBCAT,MAINTENANCE\nAA_BB,Cat,Sub,Yes\n",
}


def write_csv_extracts(folder, overrides=None):
    for name, text in {**CSV_EXTRACTS, **(overrides or {})}.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")


def test_csv_ingest_types_trims_and_keeps_empty_text(spark, tmp_path):
    source = tmp_path / "extracts"
    source.mkdir()
    write_csv_extracts(source)
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    loads = wh.load_bronze(str(source), fmt="csv")
    assert {x.table_name: x.rows_written for x in loads} == {
        "crm_cust_info": 3, "crm_prd_info": 1, "crm_sales_details": 2, "erp_loc_a101": 2, "erp_cust_az12": 2,
        "erp_px_cat_g1v2": 1}
    customers = {r.cst_key: r for r in wh.table("bronze", "crm_cust_info").collect()}
    assert customers["CU1"].cst_firstname == "Ann" and customers["CU1"].cst_lastname == "  Lee"
    assert customers["CU2"].cst_firstname is None and customers["CU2"].cst_lastname == ""
    assert customers["CU2"].cst_marital_status == "M" and customers["CU3"].cst_id is None
    assert wh.table("bronze", "crm_prd_info").schema == RAW_SCHEMAS["crm_prd_info"]
    prd = wh.table("bronze", "crm_prd_info").first()
    assert prd.prd_start_dt == dt.datetime(2019, 1, 1) and prd.prd_nm == "Widget" and prd.prd_line == "M"
    assert wh.table("bronze", "erp_px_cat_g1v2").columns == ["id", "cat", "subcat", "maintenance"]


def test_bad_value_fails_the_load_and_keeps_the_previous_layer(spark, tmp_path):
    source = tmp_path / "extracts"
    source.mkdir()
    write_csv_extracts(source)
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    wh.load_bronze(str(source), fmt="csv")
    before = sorted(tuple(r) for r in wh.table("bronze", "crm_sales_details").collect())
    # Made-up corrupt extract: a quantity that is not a number.
    write_csv_extracts(source, {"crm_sales_details": CSV_EXTRACTS["crm_sales_details"] +
                                "SO3,X1,1,20200101,20200105,20200110,10,two,5\n"})
    with pytest.raises(Exception):
        wh.load_bronze(str(source), fmt="csv")
    after = sorted(tuple(r) for r in wh.table("bronze", "crm_sales_details").collect())
    assert after == before
    failed = wh.store.audit().where(F.col("status") == "FAILED").collect()
    assert [r.table_name for r in failed] == ["crm_sales_details"] and failed[0].error


def test_refresh_resumes_after_a_stop_without_duplicates(spark, tmp_path, monkeypatch):
    source = table_dir("sf0.001")
    clean = Warehouse(spark, str(tmp_path / "clean"))
    _, uninterrupted = clean.refresh(source, AS_OF)
    expected = {(x.layer, x.table_name): x.rows_written for x in uninterrupted}

    wh = Warehouse(spark, str(tmp_path / "stopped"))
    wh.refresh(source, AS_OF)
    first_fact = wh.table("gold", "fact_sales").count()

    original = Warehouse.build_star_schema

    def stop_in_gold(self, *args, **kwargs):
        raise RuntimeError("stopped while building gold")

    monkeypatch.setattr(Warehouse, "build_star_schema", stop_in_gold)
    with pytest.raises(RuntimeError):
        wh.refresh(source, AS_OF)
    # Readers still see the last complete run.
    assert wh.table("gold", "fact_sales").count() == first_fact
    monkeypatch.setattr(Warehouse, "build_star_schema", original)

    run_id, resumed = wh.refresh(source, AS_OF)
    assert {(x.layer, x.table_name): x.rows_written for x in resumed} == expected
    ok = wh.store.audit(run_id).where(F.col("status") == "OK").groupBy("layer", "table_name").count()
    assert {r["count"] for r in ok.collect()} == {1}
    fact = wh.table("gold", "fact_sales")
    assert fact.count() == expected[("gold", "fact_sales")]
    keys = wh.table("gold", "dim_customers").select("customer_key")
    orphans = fact.where(F.col("customer_key").isNotNull()).join(keys, "customer_key", "left_anti")
    assert orphans.count() == 0


def test_silver_tables_share_one_load_time(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    wh.load_bronze(table_dir("sf0.001"))
    wh.load_silver(AS_OF)
    stamps = set()
    for name in ("silver_customers", "silver_products", "silver_sales", "silver_locations",
                 "silver_demographics", "silver_categories"):
        stamps |= {r[0] for r in wh.table("silver", name).select("dwh_create_date").distinct().collect()}
    assert len(stamps) == 1


def test_reports_are_published_as_tables(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    wh.refresh(table_dir("sf0.001"), AS_OF)
    loads = wh.publish_reports(AS_OF)
    assert {x.table_name for x in loads} == {"report_customers", "report_products"}
    assert wh.table("reports", "report_customers").count() == loads[0].rows_written


def test_layers_match_their_declared_schemas(spark):
    from goldleaf.jobs.inputs import silver, star
    from goldleaf.sources.schemas import GOLD_SCHEMAS, SILVER_SCHEMAS
    from goldleaf.sources.store import publish_view

    tables = silver(spark, table_dir("sf0.001"), AS_OF, dt.datetime(2025, 1, 2, 3, 4, 5))
    for name, schema in SILVER_SCHEMAS.items():
        assert [(f.name, f.dataType) for f in tables[name].schema.fields] == [
            (f.name, f.dataType) for f in schema.fields], name
    s = star(spark, table_dir("sf0.001"))
    for name, df in (("dim_customers", s.dim_customers), ("dim_products", s.dim_products),
                     ("fact_sales", s.fact_sales)):
        assert [(f.name, f.dataType) for f in df.schema.fields] == [
            (f.name, f.dataType) for f in GOLD_SCHEMAS[name].fields], name
    publish_view(s.dim_products, "dim_products_view")
    assert spark.sql("SELECT count(*) FROM dim_products_view").first()[0] == s.products.rows


def test_load_audit_reports_each_written_table_once(spark, tmp_path):
    from goldleaf.jobs.loads import load_audit, refresh_warehouse

    folder = str(tmp_path / "warehouse")
    audit = load_audit(spark, table_dir("sf0.001"), warehouse_dir=folder).collect()
    assert len(audit) == 15
    assert {r.status for r in audit} == {"OK"} and all(r.error is None for r in audit)
    assert all(r.seconds is not None and r.seconds >= 0 for r in audit)
    counts = {(r.layer, r.table_name): r.rows_written for r in
              refresh_warehouse(spark, table_dir("sf0.001"), warehouse_dir=folder).collect()}
    assert {(r.layer, r.table_name): r.rows_written for r in audit} == counts


def test_csv_extracts_round_trip_to_the_same_bronze(spark, tmp_path):
    from goldleaf.sources.extracts import read_bronze
    from tests.conftest import as_bag

    source = table_dir("sf0.001")
    csv_dir = tmp_path / "csv"
    for name in RAW_SCHEMAS:
        (spark.read.parquet(f"{source}/{name}.parquet").coalesce(1).write
         .option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).option("escape", '"')
         .csv(str(csv_dir / f"{name}.csv")))
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    wh.load_bronze(str(csv_dir), fmt="csv")
    from_parquet = read_bronze(spark, source)
    for name in RAW_SCHEMAS:
        loaded = wh.table("bronze", name)
        assert loaded.schema == from_parquet[name].schema, name
        assert as_bag(loaded.collect()) == as_bag(from_parquet[name].collect()), name


def test_fact_is_stored_by_order_year(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    _, loads = wh.refresh(table_dir("sf0.001"), AS_OF)
    fact = wh.table("gold", "fact_sales")
    assert fact.columns == ["order_number", "product_key", "customer_key", "order_date", "shipping_date",
                            "due_date", "sales_amount", "quantity", "price"]
    assert fact.count() == {x.table_name: x.rows_written for x in loads}["fact_sales"]
    by_year = wh.table("gold", "fact_sales", with_partitions=True).where(F.col("order_year") == 2020)
    plan = by_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan
    assert by_year.count() == fact.where(F.year("order_date") == 2020).count()


def test_a_table_can_be_written_by_folder_without_moving_its_rows(spark, tmp_path):
    rows = spark.range(400, numPartitions=4)
    store = LayerStore(spark, str(tmp_path))
    load = store.write_table("run", "gold", "t", lambda: rows, partition_by={"third": F.col("id") % 3}, gather=False)
    written = store.read_table("gold", "t", "run")
    assert load.rows_written == 400 and as_bag(written.select("id").collect()) == as_bag(rows.collect())
    assert written.select(F.input_file_name()).distinct().count() == 12  # each of the four tasks wrote its own files
