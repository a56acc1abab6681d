"""Load jobs: raw extracts to bronze, silver and gold, published atomically.

A :class:`Warehouse` owns one folder (see :mod:`goldleaf.sources.store`).
Every load stages its tables under a run id and publishes them with one
commit record, so readers never see half a layer, and a failed or stopped
run leaves the previous tables in place.  Restarting a run skips the
tables it already finished and rewrites the rest.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf import __version__
from goldleaf.operators import Numbered
from goldleaf.plans.reports import report_customers, report_products
from goldleaf.plans.silver import build_silver
from goldleaf.plans.star import dim_customers, dim_products, fact_sales, linked_in_place
from goldleaf.sources.extracts import extract_path, files_state, read_extract, to_bronze
from goldleaf.sources.schemas import GOLD_TABLES, RAW_SCHEMAS, SILVER_SOURCES
from goldleaf.sources.store import LayerStore, TableLoad, new_run_id, run_load_time

REPORT_TABLES = ("report_customers", "report_products")

# The fact is stored in one folder per order year, so readers bounded by
# date skip whole years; lines without an order date share one folder.
FACT_PARTITION = "order_year"


def fact_partitions() -> dict:
    return {FACT_PARTITION: F.year("order_date")}


# Tables of one layer written at the same time.  They are independent, so
# their Spark jobs overlap on the cluster instead of queueing one by one.
PARALLEL_TABLES = 6


class Warehouse:
    """Bronze, silver, gold and report tables kept under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = LayerStore(spark, root)
        # Runs that continue a stopped one: that run and the tables it finished.
        self._continued: dict[str, tuple[str, dict[tuple[str, str], int]]] = {}

    # ------------------------------------------------------------ helpers

    def _write(self, run_id: str, layer: str, name: str, build: Callable[[], DataFrame],
               source: str | None, finished: dict[tuple[str, str], int],
               partition_by: dict | None = None, gather: bool = True) -> TableLoad:
        if (layer, name) in finished:
            return TableLoad(layer, name, finished[(layer, name)], 0.0)
        earlier, done = self._continued.get(run_id, ("", {}))
        if (layer, name) in done:
            return self.store.write_table(run_id, layer, name, lambda: self.table(layer, name, earlier), source, partition_by)
        return self.store.write_table(run_id, layer, name, build, source, partition_by, gather)

    def _write_all(self, run_id: str, layer: str, builds: dict[str, Callable[[], DataFrame]],
                   source: str | None, finished: dict[tuple[str, str], int]) -> list[TableLoad]:
        """Write independent tables of one layer concurrently, in a stable order.

        Every table is attempted; if any failed, the first error is raised
        after the others have finished and been audited.
        """
        with ThreadPoolExecutor(max_workers=min(PARALLEL_TABLES, max(1, len(builds)))) as pool:
            futures = {name: pool.submit(self._write, run_id, layer, name, build, source, finished)
                       for name, build in builds.items()}
        errors = [f.exception() for f in futures.values() if f.exception() is not None]
        if errors:
            raise errors[0]
        return [futures[name].result() for name in builds]

    def _finished(self, run_id: str | None, resumed: bool) -> dict[tuple[str, str], int]:
        return self.store.finished_tables(run_id) if resumed and run_id else {}

    def table(self, layer: str, name: str, run_id: str | None = None, with_partitions: bool = False) -> DataFrame:
        """A published table (or one staged by ``run_id``).

        All tables of a layer come from the run that was published when the
        first of them was read; ``see_latest`` moves on to a newer one.

        The fact comes with its declared columns; ``with_partitions`` adds
        its ``order_year`` partition column, on which filters prune folders.
        """
        df = self.store.read_table(layer, name, run_id)
        if layer == "gold" and name == "fact_sales" and not with_partitions:
            return df.drop(FACT_PARTITION)
        return df

    def tables(self, layer: str, names: Iterable[str], run_id: str | None = None) -> dict[str, DataFrame]:
        """Several tables of one run."""
        return {name: self.table(layer, name, run_id) for name in names}

    def see_latest(self) -> None:
        """Read the newest published tables from now on."""
        self.store.see_latest()

    # ------------------------------------------------------------ layers

    def load_bronze(self, source_dir: str, fmt: str = "parquet", run_id: str | None = None,
                    commit: bool = True, source: str | None = None) -> list[TableLoad]:
        """Load the six extracts with their declared schemas, right-trimming text.

        A value that does not fit its declared type fails the load, and the
        previously published bronze tables stay as they were.
        """
        finished = self._finished(run_id, run_id is not None)
        run_id = run_id or new_run_id()
        builds = {
            name: (lambda p=extract_path(source_dir, name, fmt), s=schema: to_bronze(read_extract(self.spark, p, s, fmt)))
            for name, schema in RAW_SCHEMAS.items()
        }
        with self.store.audit_batch():
            loads = self._write_all(run_id, "bronze", builds, source, finished)
        if commit:
            self.store.commit(run_id, ["bronze"])
        return loads

    def load_silver(self, as_of: dt.date, run_id: str | None = None, bronze_run: str | None = None,
                    commit: bool = True, source: str | None = None) -> list[TableLoad]:
        """Rebuild the six silver tables from bronze with one load time for all."""
        finished = self._finished(run_id, run_id is not None)
        run_id = run_id or new_run_id()
        bronze = self.tables("bronze", RAW_SCHEMAS, bronze_run)
        silver = build_silver(bronze, as_of, run_load_time(run_id))
        with self.store.audit_batch():
            loads = self._write_all(run_id, "silver", {name: (lambda n=name: silver[n]) for name in SILVER_SOURCES},
                                    source, finished)
        if commit:
            self.store.commit(run_id, ["silver"])
        return loads

    def build_star_schema(self, silver: dict[str, DataFrame] | None = None, run_id: str | None = None,
                          silver_run: str | None = None, commit: bool = True,
                          source: str | None = None) -> list[TableLoad]:
        """Write both dimensions, then the fact keyed from the *written* dimensions.

        Building the fact from the staged dimension tables guarantees its
        keys match them, even when a restarted run reuses dimensions written
        before the stop.
        """
        finished = self._finished(run_id, run_id is not None)
        run_id = run_id or new_run_id()
        if silver is None:
            silver = self.tables("silver", SILVER_SOURCES, silver_run)
        dimensions = {
            "dim_customers": lambda: dim_customers(
                silver["silver_customers"], silver["silver_demographics"], silver["silver_locations"]).frame,
            "dim_products": lambda: dim_products(silver["silver_products"], silver["silver_categories"]).frame,
        }
        with self.store.audit_batch():
            customers, products = self._write_all(run_id, "gold", dimensions, source, finished)
            staged_customers = Numbered(self.table("gold", "dim_customers", run_id), customers.rows_written)
            staged_products = Numbered(self.table("gold", "dim_products", run_id), products.rows_written)
            fact = self._write(run_id, "gold", "fact_sales", lambda: fact_sales(
                silver["silver_sales"], staged_products, staged_customers), source, finished, fact_partitions(),
                gather=linked_in_place(staged_customers))
        if commit:
            self.store.commit(run_id, ["gold"])
        return [customers, products, fact]

    def refresh(self, source_dir: str, as_of: dt.date, fmt: str = "parquet",
                run_id: str | None = None) -> tuple[str, list[TableLoad]]:
        """Bronze, then silver, then gold, committed together at the end.

        If the last run over the same files, date and library version was
        stopped, the new one copies the tables it finished and keeps its load
        time.  Every refresh writes to a run of its own, so two at a time do
        not touch each other's tables; a changed extract starts from scratch.
        """
        files = files_state(self.spark, *(extract_path(source_dir, name, fmt) for name in RAW_SCHEMAS))
        state = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "changed_at").cast("decimal(38,0)"))).first()
        source = f"{source_dir}|{as_of.isoformat()}|{fmt}|{__version__}|{state[0]}|{state[1]}"
        if run_id is None:
            stopped = self.store.unfinished_run(source)
            run_id = new_run_id(stopped)
            if stopped:
                self._continued[run_id] = stopped, self.store.finished_tables(stopped)
        loads = self.load_bronze(source_dir, fmt, run_id, commit=False, source=source)
        loads += self.load_silver(as_of, run_id, bronze_run=run_id, commit=False, source=source)
        loads += self.build_star_schema(run_id=run_id, silver_run=run_id, commit=False, source=source)
        self.store.commit(run_id, ["bronze", "silver", "gold"])
        return run_id, loads

    def publish_reports(self, as_of: dt.date, fact: DataFrame | None = None, customers: DataFrame | None = None,
                        products: DataFrame | None = None, run_id: str | None = None) -> list[TableLoad]:
        """Write the customer and product reports as named tables."""
        finished = self._finished(run_id, run_id is not None)
        run_id = run_id or new_run_id()
        given = {"fact_sales": fact, "dim_customers": customers, "dim_products": products}
        stored = self.tables("gold", [name for name, df in given.items() if df is None]) if any(df is None for df in given.values()) else {}
        f, c, p = (stored[name] if df is None else df for name, df in given.items())
        builds = {
            "report_customers": lambda: report_customers(f, c, as_of),
            "report_products": lambda: report_products(f, p, as_of),
        }
        with self.store.audit_batch():
            loads = self._write_all(run_id, "reports", builds, None, finished)
        self.store.commit(run_id, ["reports"])
        return loads


__all__ = ["GOLD_TABLES", "REPORT_TABLES", "Warehouse"]
