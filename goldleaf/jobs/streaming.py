"""Streaming jobs over the order lines and events of a source folder.

Output and checkpoint folders live under the cluster's shared
``spark.checkpoint.dir``, one set per source folder and library version,
so running a job again continues where the previous run stopped, and a
new version of the cleansing rules starts its own table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from goldleaf import __version__
from goldleaf.settings import stable_path
from goldleaf.streaming.sales_feed import run_monthly_sales_stream, run_silver_sales_stream
from goldleaf.streaming.sessions import run_sessions_stream


def feed_path(source_dir: str) -> str:
    """The order-line extract of ``source_dir``, a file or a folder of files."""
    return f"{source_dir.rstrip('/')}/crm_sales_details.parquet*"


def _home(spark: SparkSession, source_dir: str, job: str) -> str:
    digest = hashlib.sha1(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return stable_path(spark, "goldleaf", "streams", digest, f"v{__version__}", job)


def stream_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleanse the order-line feed incrementally into the silver sales table."""
    home = _home(spark, source_dir, "silver_sales")
    return run_silver_sales_stream(spark, feed_path(source_dir), f"{home}/table", f"{home}/checkpoint")


def stream_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales, units and distinct buyers kept current as lines stream in."""
    home = _home(spark, source_dir, "monthly_buyers")
    return run_monthly_sales_stream(spark, feed_path(source_dir), f"{home}/sums", f"{home}/checkpoint")


def event_sessions(spark: SparkSession, source_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of each user, kept current as events stream in."""
    home = _home(spark, source_dir, f"event_sessions_{gap_minutes}")
    return run_sessions_stream(spark, f"{source_dir.rstrip('/')}/events.parquet*", f"{home}/visits", f"{home}/checkpoint", gap_minutes)
