"""Bring a warehouse up to date from newly delivered customers and order lines.

A delivery is merged into the tables of the last one.  Customers keep their
surrogate keys, and only customers that the delivery names are built anew.
The fact's files have to be written again in any case, so all order lines are
linked in one pass over them instead of first telling apart which ones changed.
The warehouse ends where a full refresh would, up to the numbers chosen as keys.

Beside the star schema, a run keeps what the next delivery needs: the customer
records and cleansed order lines that it added, and the deliveries so far with
the runs that hold their rows.  Later runs read those rows where they are, so
the folders of these runs have to stay.  All of it is published in one step, so
a stopped run leaves the earlier tables in place and can be repeated, and a
delivery that is already in is not applied again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from goldleaf.operators import Numbered, dense_key
from goldleaf.plans.loads import Warehouse, fact_partitions
from goldleaf.plans.silver import silver_customers, silver_sales
from goldleaf.plans.star import CUSTOMER_COLUMNS, CUSTOMER_KEY_ORDER, customer_rows, dim_products, fact_sales, linked_in_place
from goldleaf.sources.store import new_run_id

LAYER = "deliveries"
DELIVERIES = "delivery string, table_name string, row_count bigint, run_id string"


def _row_sums(table: DataFrame) -> list[Column]:
    row = F.xxhash64(*table.columns).cast("decimal(38,0)")
    return [F.count("*").alias("rows"), F.sum(row).alias("hashes"),
            F.sum(F.pmod(row * row, F.lit(2 ** 31 - 1)).cast("decimal(38,0)")).alias("squares")]


def observed(table: DataFrame) -> tuple[DataFrame, Observation]:
    """A table whose ``fingerprint`` is known once it was written, and what tells it."""
    seen = Observation()
    return table.observe(seen, *_row_sums(table)), seen


def fingerprint(*tables: DataFrame | Observation) -> str:
    """Tells deliveries apart by their rows, repeats included, in whatever order these come."""
    parts = []
    for table in tables:
        sums = table.get if isinstance(table, Observation) else table.agg(*_row_sums(table)).first()
        parts += [sums[name] for name in ("rows", "hashes", "squares")]
    return "-".join(str(part) for part in parts)


def _merged_customers(before: DataFrame, changed: DataFrame, rows: DataFrame) -> DataFrame:
    """The customer dimension with the rows of changed customers replaced.

    A customer has several rows if the other sources repeat it.  Its rows take
    its earlier keys one by one; what is left over gets new keys.
    """
    order = [F.col(c).asc_nulls_last() for c in CUSTOMER_KEY_ORDER[1:]]
    keys = before.join(changed, "customer_id", "left_semi").select(
        "customer_id", "customer_key", F.row_number().over(Window.partitionBy("customer_id").orderBy("customer_key")).alias("place"))
    placed = rows.withColumn("place", F.row_number().over(Window.partitionBy("customer_id").orderBy(*order)))
    keyed = placed.join(keys, ["customer_id", "place"], "left")
    last_key = before.agg(F.max("customer_key")).first()[0] or 0
    # Rows without a key come first, so their numbers have no gaps; the others are numbered only to be made once.
    numbered = dense_key(keyed, [F.col("customer_key").isNotNull(), *(F.col(c).asc_nulls_last() for c in CUSTOMER_KEY_ORDER)], "number").frame
    merged = numbered.withColumn("customer_key", F.coalesce("customer_key", F.col("number") + F.lit(last_key).cast("long")))
    return before.join(changed, "customer_id", "left_anti").select(*CUSTOMER_COLUMNS).unionByName(merged.select(*CUSTOMER_COLUMNS))


def _deliveries(warehouse: Warehouse, known: str) -> DataFrame:
    """The deliveries that run ``known`` holds, one row per table of the star schema."""
    found = warehouse.table(LAYER, "deliveries", known)
    # Runs of earlier versions of this library hold the rows of all deliveries before them.
    return found if "run_id" in found.columns else found.withColumn("run_id", F.lit(known))


def apply_delivery(warehouse: Warehouse, customers: DataFrame, lines: DataFrame, silver: dict[str, DataFrame]) -> dict[str, int]:
    """Merge bronze customer records and order lines; row counts of the star schema after it.

    ``silver`` holds the cleansed products, categories, demographics and
    locations, which are delivered whole; products are numbered with the first
    delivery.
    """
    store = warehouse.store
    store.see_latest()
    known = store.committed_run(LAYER)
    earlier = _deliveries(warehouse, known).collect() if known else []
    run_id, counts = new_run_id(), {}

    def write(layer: str, name: str, table: DataFrame, partition_by: dict | None = None, gather: bool = True) -> DataFrame:
        counts[name] = store.write_table(run_id, layer, name, lambda: table, partition_by=partition_by, gather=gather).rows_written
        return warehouse.table(layer, name, run_id)

    with store.audit_batch():
        (customers, seen_customers), (lines, seen_lines) = observed(customers), observed(lines)
        new_records = write(LAYER, "customer_records", customers)
        write(LAYER, "sales_lines", silver_sales(lines))
        delivery = fingerprint(seen_customers, seen_lines)
        applied = {r["table_name"]: r["row_count"] for r in earlier if r["delivery"] == delivery}
        if applied:
            return applied

        runs = sorted({r["run_id"] for r in earlier} | {run_id})
        changed = new_records.where("cst_id is not null").select(F.col("cst_id").cast("long").alias("customer_id")).distinct()
        records = store.read_parts(LAYER, "customer_records", runs)
        if known:
            records = records.join(changed, records["cst_id"] == changed["customer_id"], "left_semi")
        rows = customer_rows(silver_customers(records), silver["silver_demographics"], silver["silver_locations"])
        if known:
            old_customers = warehouse.table("gold", "dim_customers", known)
            products = write("gold", "dim_products", warehouse.table("gold", "dim_products", known))
        else:
            old_customers = rows.where("false").withColumn("customer_key", F.lit(None).cast("long"))
            products = write("gold", "dim_products", dim_products(silver["silver_products"], silver["silver_categories"]).frame)
        people = write("gold", "dim_customers", _merged_customers(old_customers, changed, rows))
        stars = Numbered(products, counts["dim_products"]), Numbered(people, counts["dim_customers"])
        fact = fact_sales(store.read_parts(LAYER, "sales_lines", runs), *stars)
        write("gold", "fact_sales", fact, fact_partitions(), gather=linked_in_place(stars[1]))
        log = [(delivery, name, counts[name], run_id) for name in ("dim_customers", "dim_products", "fact_sales")]
        write(LAYER, "deliveries", warehouse.spark.createDataFrame([*map(tuple, earlier), *log], DELIVERIES))
    store.commit(run_id, [LAYER, "gold"])
    return {name: n for _, name, n, _ in log}
