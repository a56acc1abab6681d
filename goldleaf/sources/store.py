"""A folder of warehouse tables, staged per run and published atomically.

Plain Parquet has no multi-table transaction, so every run writes its
tables under its own folder, ``runs/<run_id>/<layer>/<table>``, and nothing
a reader sees changes until a *commit record* names the run.  Two small
append-only logs live beside the runs:

* ``_audit`` - one row per table load attempt, with rows, seconds, status
  and error.  An ``OK`` row is written only after its table is complete,
  so it doubles as the run's progress: a restarted run skips those tables
  and rewrites any other from scratch, and no row is lost or written twice.
  Rows of one layer are appended together when the layer ends or fails.
* ``_commits`` - one row per published (run, layer); readers take, per
  layer, the newest run that was committed.  A commit is one single-file
  write, so a run's layers appear together or not at all.

The logs hold a few rows per run and are read with Spark like any table.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.settings import load_time

COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("layer", T.StringType(), False),
    T.StructField("committed_at", T.TimestampNTZType(), False),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType(), False),
    T.StructField("layer", T.StringType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("rows_written", T.LongType(), True),
    T.StructField("seconds", T.DoubleType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("error", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("logged_at", T.TimestampNTZType(), False),
])


@dataclass(frozen=True)
class TableLoad:
    """What one table write did."""

    layer: str
    table_name: str
    rows_written: int
    seconds: float


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` queryable by ``name`` in Spark SQL for this session."""
    df.createOrReplaceTempView(name)
    return df


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet table, or no rows if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


_RUN_TIME = "%Y%m%dT%H%M%S"


def utc_now() -> dt.datetime:
    """The time that logs are ordered by; it never goes back with the clocks."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def new_run_id(continues: str | None = None) -> str:
    """A run of its own; one that continues a stopped run keeps that run's load time."""
    started = continues.split("-")[0] if continues else load_time().strftime(_RUN_TIME)
    return f"{started}-{uuid.uuid4().hex}"


def run_load_time(run_id: str) -> dt.datetime:
    """The one load time of a run, stamped on all its tables."""
    try:
        return dt.datetime.strptime(run_id.split("-")[0], _RUN_TIME)
    except ValueError:  # a run id chosen by the caller
        return load_time()


class LayerStore:
    """Staged, atomically published warehouse tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pending: list[tuple] | None = None
        self._seen: dict[str, str] = {}

    # ------------------------------------------------------------ paths

    def table_path(self, run_id: str, layer: str, name: str) -> str:
        return f"{self.root}/runs/{run_id}/{layer}/{name}"

    def _log_path(self, log: str) -> str:
        return f"{self.root}/_{log}"

    # ------------------------------------------------------------ logs

    def _read_log(self, log: str, schema: T.StructType) -> DataFrame:
        return read_if_present(self.spark, self._log_path(log), schema)

    def _append_log(self, log: str, rows: list[tuple], schema: T.StructType) -> None:
        # One file per append, so each append becomes visible at once.
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(self._log_path(log))

    def finished_tables(self, run_id: str) -> dict[tuple[str, str], int]:
        """(layer, table) pairs that ``run_id`` has already written completely."""
        rows = self._read_log("audit", AUDIT_SCHEMA).where(
            (F.col("run_id") == run_id) & (F.col("status") == "OK")).select(
            "layer", "table_name", "rows_written").collect()
        return {(r["layer"], r["table_name"]): r["rows_written"] for r in rows}

    def unfinished_run(self, source: str) -> str | None:
        """The newest run for ``source``, if it wrote tables but was never committed."""
        progress = self._read_log("audit", AUDIT_SCHEMA).where(
            (F.col("source") == source) & (F.col("status") == "OK"))
        committed = self._read_log("commits", COMMIT_SCHEMA).select("run_id", F.lit(True).alias("done")).distinct()
        newest = progress.groupBy("run_id").agg(F.max("logged_at").alias("last")).join(committed, "run_id", "left").orderBy(
            F.col("last").desc()).limit(1).collect()
        return newest[0]["run_id"] if newest and not newest[0]["done"] else None

    def committed_run(self, layer: str) -> str | None:
        """The run whose tables readers of ``layer`` see."""
        latest = self._read_log("commits", COMMIT_SCHEMA).where(F.col("layer") == layer).orderBy(
            F.col("committed_at").desc(), F.col("run_id").desc()).limit(1).collect()
        return latest[0]["run_id"] if latest else None

    def seen_run(self, layer: str) -> str:
        """The run this store reads ``layer`` from: the one committed when it first did so.

        Tables read one after another therefore belong together, whatever is
        published meanwhile.
        """
        if layer not in self._seen:
            run = self.committed_run(layer)
            if run is None:
                raise LookupError(f"no committed {layer} layer under {self.root}")
            self._seen[layer] = run
        return self._seen[layer]

    def see_latest(self) -> None:
        """Read the newest committed runs from now on."""
        self._seen.clear()

    def commit(self, run_id: str, layers: Iterable[str]) -> None:
        """Publish ``layers`` of ``run_id`` together; this store reads the newest runs from now on."""
        now = utc_now()
        self._append_log("commits", [(run_id, layer, now) for layer in layers], COMMIT_SCHEMA)
        self.see_latest()

    @contextmanager
    def audit_batch(self) -> Iterator[None]:
        """Buffer audit rows and append them in one write when the block ends.

        The rows are written whether the block finishes or raises, so a
        failure is always on record before it propagates.
        """
        if self._pending is not None:
            yield
            return
        self._pending = []
        try:
            yield
        finally:
            rows, self._pending = self._pending, None
            if rows:
                self._append_log("audit", rows, AUDIT_SCHEMA)

    def _audit_row(self, row: tuple) -> None:
        if self._pending is not None:
            self._pending.append(row)
        else:
            self._append_log("audit", [row], AUDIT_SCHEMA)

    def audit(self, run_id: str | None = None) -> DataFrame:
        """Audit rows, of one run or of all runs."""
        df = self._read_log("audit", AUDIT_SCHEMA)
        return df if run_id is None else df.where(F.col("run_id") == run_id)

    # ------------------------------------------------------------ tables

    def write_table(self, run_id: str, layer: str, name: str, build: Callable[[], DataFrame],
                    source: str | None = None, partition_by: dict[str, Column] | None = None,
                    gather: bool = True) -> TableLoad:
        """Stage one table of a run and audit it.

        ``build`` is called inside the timed section, so planning work such
        as numbering keys counts toward the table's load time.  The row
        count is observed during the write itself, without a second pass.
        A failure is audited and then raised.  ``partition_by`` names extra
        columns, computed from the table, that the files are partitioned by.
        ``gather`` first brings the rows of each folder together; without it
        every task writes its rows to a file per folder, which saves moving a
        table so large that these files are not small.
        """
        started = time.monotonic()
        try:
            observation = Observation(f"{layer}.{name}.{uuid.uuid4().hex[:6]}")
            df = build().observe(observation, F.count(F.lit(1)).alias("rows"))
            # Rows of one folder go to one task, or to several if there are many: few files, none of them huge.
            if partition_by:
                df = df.withColumns(partition_by)
                df = df.hint("rebalance", *partition_by) if gather else df
            writer = df.write.partitionBy(*partition_by) if partition_by else df.write
            writer.mode("overwrite").parquet(self.table_path(run_id, layer, name))
            rows = int(observation.get["rows"])
        except Exception as exc:
            seconds = time.monotonic() - started
            self._audit_row((run_id, layer, name, None, seconds, "FAILED", str(exc), source, utc_now()))
            raise
        seconds = time.monotonic() - started
        self._audit_row((run_id, layer, name, rows, seconds, "OK", None, source, utc_now()))
        return TableLoad(layer, name, rows, seconds)

    def read_table(self, layer: str, name: str, run_id: str | None = None) -> DataFrame:
        """A table of ``run_id``, else of the run that this store sees."""
        return self.spark.read.parquet(self.table_path(run_id or self.seen_run(layer), layer, name))

    def read_parts(self, layer: str, name: str, run_ids: Iterable[str]) -> DataFrame:
        """The rows of a table to which each of some runs added its own."""
        return self.spark.read.parquet(*(self.table_path(run_id, layer, name) for run_id in run_ids))
