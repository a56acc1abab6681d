"""Jobs that write warehouse tables and report what they wrote.

Without an explicit ``warehouse_dir`` the tables go to a folder under the
cluster's shared ``spark.checkpoint.dir``, one per source folder, so that
repeated runs over the same extracts share their history and can resume.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.jobs.inputs import silver, star
from goldleaf.plans.dashboard import publish_dashboard as write_dashboard
from goldleaf.plans.history import build_history
from goldleaf.plans.increments import apply_delivery
from goldleaf.plans.loads import Warehouse
from goldleaf.plans.quarantine import quarantine_sales as set_aside
from goldleaf.plans.silver import build_silver, silver_customers, silver_products
from goldleaf.settings import as_date, scratch_path, stable_path
from goldleaf.sources.extracts import read_bronze
from goldleaf.sources.store import TableLoad


def default_warehouse(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> Warehouse:
    """The warehouse kept for ``source_dir`` (or at ``warehouse_dir``)."""
    if warehouse_dir is None:
        digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
        warehouse_dir = stable_path(spark, "goldleaf", "warehouse", digest)
    return Warehouse(spark, warehouse_dir)


def _report(spark: SparkSession, loads: list[TableLoad], count_name: str, with_layer: bool = False) -> DataFrame:
    if with_layer:
        return spark.createDataFrame([(x.layer, x.table_name, x.rows_written) for x in loads],
                                     f"layer string, table_name string, {count_name} bigint")
    return spark.createDataFrame([(x.table_name, x.rows_written) for x in loads],
                                 f"table_name string, {count_name} bigint")


def load_bronze(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the six extracts into bronze; one row per table with its row count."""
    loads = default_warehouse(spark, source_dir, warehouse_dir).load_bronze(source_dir)
    return _report(spark, loads, "rows_loaded")


def load_silver(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                warehouse_dir: str | None = None) -> DataFrame:
    """Refresh bronze from the extracts, then rebuild the six silver tables from it."""
    wh = default_warehouse(spark, source_dir, warehouse_dir)
    wh.load_bronze(source_dir)
    loads = wh.load_silver(as_date(as_of))
    return _report(spark, loads, "rows_written")


def build_star_schema(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                      warehouse_dir: str | None = None) -> DataFrame:
    """Write both dimensions and the fact as one consistent, published set."""
    wh = default_warehouse(spark, source_dir, warehouse_dir)
    loads = wh.build_star_schema(silver(spark, source_dir, as_of))
    return _report(spark, loads, "rows_written")


def refresh_warehouse(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                      warehouse_dir: str | None = None) -> DataFrame:
    """End-to-end refresh; one row per table written, with its layer."""
    _, loads = default_warehouse(spark, source_dir, warehouse_dir).refresh(source_dir, as_date(as_of))
    return _report(spark, loads, "rows_written", with_layer=True)


def load_audit(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
               warehouse_dir: str | None = None) -> DataFrame:
    """The audit rows of one refresh run: the latest record per table written."""
    wh = default_warehouse(spark, source_dir, warehouse_dir)
    run_id, _ = wh.refresh(source_dir, as_date(as_of))
    audit = wh.store.audit(run_id).where(F.col("status") == "OK")
    latest = Window.partitionBy("layer", "table_name").orderBy(F.col("logged_at").desc())
    return audit.withColumn("__n", F.row_number().over(latest)).where(F.col("__n") == 1).select(
        "layer", "table_name", "rows_written", "seconds", "status", "error")


def publish_reports(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                    warehouse_dir: str | None = None) -> DataFrame:
    """Write both reports as tables; one row per report with its row count."""
    s = star(spark, source_dir, as_of)
    loads = default_warehouse(spark, source_dir, warehouse_dir).publish_reports(
        as_date(as_of), s.dealt_fact, s.dim_customers, s.dim_products)
    return _report(spark, loads, "rows_written")


def publish_dashboard(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                      warehouse_dir: str | None = None) -> DataFrame:
    """Write every figure of the sales dashboards, all from one run, and return them."""
    return write_dashboard(default_warehouse(spark, source_dir, warehouse_dir), silver(spark, source_dir, as_of))


def refresh_increment(spark: SparkSession, source_dir: str, cutoff: dt.date | str = "2024-01-01",
                      warehouse_dir: str | None = None) -> DataFrame:
    """Load what was known before ``cutoff``, then merge the rest; rows per gold table before and after.

    The warehouse lies in ``warehouse_dir``, by default in a new folder under
    ``spark.checkpoint.dir``.
    """
    cutoff = as_date(cutoff)
    warehouse = Warehouse(spark, warehouse_dir or scratch_path(spark, "goldleaf", "increments"))
    raw = read_bronze(spark, source_dir)
    customers, lines = raw["crm_cust_info"], raw["crm_sales_details"]
    reference = build_silver(raw, as_date(None))
    early_customers = F.coalesce(F.col("cst_create_date") < F.lit(cutoff), F.lit(False))
    early_lines = F.coalesce(F.col("sls_order_dt") < int(cutoff.strftime("%Y%m%d")), F.lit(False))
    before = apply_delivery(warehouse, customers.where(early_customers), lines.where(early_lines), reference)
    after = apply_delivery(warehouse, customers.where(~early_customers), lines.where(~early_lines), reference)
    return spark.createDataFrame([(name, before[name], after[name]) for name in before],
                                 "table_name string, rows_before bigint, rows_after bigint")


def build_history_schema(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Order lines with the product version and customer record of their time, written beside both."""
    raw = read_bronze(spark, source_dir, ["crm_sales_details", "crm_prd_info", "crm_cust_info", "erp_px_cat_g1v2"])
    return build_history(default_warehouse(spark, source_dir, warehouse_dir), raw)


def quarantine_sales(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Order lines that stay unusable after cleansing, with every reason.

    They are written to ``quarantine`` and all others, cleansed, to
    ``accepted`` in ``output_dir``, by default a new folder under
    ``spark.checkpoint.dir``.
    """
    raw = read_bronze(spark, source_dir, ["crm_sales_details", "crm_prd_info", "crm_cust_info"])
    return set_aside(raw["crm_sales_details"], silver_products(raw["crm_prd_info"]), silver_customers(raw["crm_cust_info"]),
                     output_dir or scratch_path(spark, "goldleaf", "quarantine"))
