"""Order lines that stay unusable after cleansing, with every reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.functions.amounts import repair_sales
from goldleaf.functions.dates import parse_int_date
from goldleaf.operators.joins import lookup_join
from goldleaf.plans.silver import silver_sales
from goldleaf.settings import scratch_path

_DATES = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def _unknown_keys(lines: DataFrame, key: str, known: DataFrame, name: str) -> DataFrame:
    """Different values of ``key`` that ``known`` does not hold, as ``name``.

    They are stored, so that they are looked for once.
    """
    path = scratch_path(lines.sparkSession, "goldleaf", "unknown")
    keys = lines.select(F.col(key).alias(name)).where(F.col(name).isNotNull()).distinct()
    unknown = keys.join(known.select(F.col(known.columns[0]).alias(name)), name, "left_anti")
    unknown.write.parquet(path)
    return lines.sparkSession.read.schema(unknown.schema).parquet(path)


def with_problems(raw_sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Bronze order lines with ``problems``, the reasons why each is unusable (none: empty).

    ``products`` and ``customers`` are silver tables.  An eight-character
    date that is in no calendar is a problem of its line and stops no other.
    """
    lines = raw_sales.withColumn("sls_cust_id", F.col("sls_cust_id").cast("long"))
    keyed = lines
    # Few keys are unknown, so lines meet these instead of all that are known, and need not be shuffled.
    for known, key, own in ((products.select("prd_key"), "sls_prd_key", "__product"), (customers.select("cst_id"), "sls_cust_id", "__customer")):
        unknown = _unknown_keys(keyed, key, known, own)
        lines = lookup_join(lines, unknown, F.col(key) == F.col(own), lookup_rows=unknown.count(), keys=(key, own), counted=raw_sales)
    impossible = F.lit(False)
    for name in _DATES:
        eight = F.coalesce(F.length(F.col(name).cast("string")) == 8, F.lit(False))
        impossible = impossible | (eight & parse_int_date(name, lenient=True).isNull())
    amount = repair_sales("sls_sales", "sls_quantity", "sls_price")
    reasons = {
        "impossible date": impossible,
        "no order date": parse_int_date("sls_order_dt", lenient=True).isNull(),
        "no amount": amount.isNull() | (amount <= 0),
        "unknown product": F.col("sls_prd_key").isNull() | F.col("__product").isNotNull(),
        "unknown customer": F.col("sls_cust_id").isNull() | F.col("__customer").isNotNull(),
    }
    found = F.array_compact(F.array(*(F.when(holds, F.lit(reason)) for reason, holds in reasons.items())))
    return lines.select(*raw_sales.columns, found.alias("problems"))


def quarantine_sales(raw_sales: DataFrame, products: DataFrame, customers: DataFrame, output_dir: str) -> DataFrame:
    """Write unusable lines to ``quarantine`` and all others, cleansed, to ``accepted`` under ``output_dir``.

    Returns the quarantined lines with their bronze values and ``problems``.
    """
    marked = with_problems(raw_sales, products, customers)
    usable = F.size("problems") == 0
    marked.where(~usable).write.parquet(f"{output_dir}/quarantine")
    silver_sales(marked.where(usable)).write.parquet(f"{output_dir}/accepted")
    return raw_sales.sparkSession.read.parquet(f"{output_dir}/quarantine")
