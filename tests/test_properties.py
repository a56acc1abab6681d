"""Properties that tie the analyses together on the medium tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from goldleaf.jobs.inputs import star
from goldleaf.plans import analytics as a
from goldleaf.plans.loads import Warehouse
from tests.conftest import as_bag, table_dir


def test_grouped_revenues_add_up_to_total_sales(spark):
    s = star(spark, table_dir("sf0.01"))
    f, p, c = s.fact_sales, s.dim_products, s.dim_customers
    total = a.total_sales(f).first()[0]
    assert a.revenue_by_category(f, p).agg(F.sum("total_revenue")).first()[0] == total
    assert a.revenue_by_customer(f, c).agg(F.sum("total_revenue")).first()[0] == total
    assert a.category_share(f, p).first()["overall_sales"] == total
    dated = a.sales_by_year_month(f).agg(F.sum("total_sales")).first()[0]
    undated = f.where(F.col("order_date").isNull()).agg(F.sum("sales_amount")).first()[0] or 0
    assert dated + undated == total
    assert a.cumulative_sales(f).orderBy(F.col("order_date").desc()).first()["running_total_sales"] == dated
    units = a.units_by_country(f, c).agg(F.sum("total_sold_items")).first()[0]
    assert units == a.total_quantity(f).first()[0]


def test_fact_keeps_every_cleansed_line_at_least_once(spark):
    s = star(spark, table_dir("sf0.01"))
    raw_lines = spark.read.parquet(f"{table_dir('sf0.01')}/crm_sales_details.parquet").count()
    assert s.fact_sales.count() >= raw_lines
    assert s.dim_customers.select("customer_key").distinct().count() == s.customers.rows
    assert s.dim_products.agg(F.min("product_key"), F.max("product_key")).first() == (1, s.products.rows)


def test_silver_reload_changes_only_the_load_time(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    wh.load_bronze(table_dir("sf0.001"))
    first = wh.load_silver(dt.date(2025, 1, 1))
    before = {x.table_name: as_bag(wh.table("silver", x.table_name).drop("dwh_create_date").collect())
              for x in first}
    stamp_before = wh.table("silver", "silver_sales").select("dwh_create_date").first()[0]
    second = wh.load_silver(dt.date(2025, 1, 1))
    for x in second:
        assert as_bag(wh.table("silver", x.table_name).drop("dwh_create_date").collect()) == before[x.table_name]
    assert wh.table("silver", "silver_sales").select("dwh_create_date").first()[0] >= stamp_before


def test_source_profile_counts_match_each_look(spark):
    from goldleaf.jobs import profiling

    folder = table_dir("sf0.001")
    summary = {r.profile: r.result_rows for r in profiling.profile_sources(spark, folder).collect()}
    for name in ("profile_keys", "list_untrimmed", "profile_domains", "profile_cost", "profile_date_order",
                 "preview_sales_repair", "profile_birthdates", "mapping_audit", "check_join_fanout",
                 "gender_conflicts"):
        assert summary[name] == getattr(profiling, name)(spark, folder).count(), name
    assert summary["count_untrimmed"] == profiling.count_untrimmed(spark, folder).agg(
        F.sum("untrimmed")).first()[0]


def test_salted_fact_build_equals_broadcast_build(spark, monkeypatch):
    import goldleaf.plans.star as star_plans
    from goldleaf.operators import lookup_join

    folder = table_dir("sf0.01")
    broadcast_fact = as_bag(star(spark, folder).fact_sales.collect())

    def never_broadcast(*args, **kwargs):
        kwargs["limit_bytes"] = 0
        return lookup_join(*args, **kwargs)

    monkeypatch.setattr(star_plans, "lookup_join", never_broadcast)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = star(spark, folder).fact_sales
        plan = salted._jdf.queryExecution().executedPlan().toString()
        assert "__lsalt" in plan
        assert as_bag(salted.collect()) == broadcast_fact
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
