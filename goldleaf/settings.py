"""Run-wide settings: the reference date and the shared working folder."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Date that ages, recencies and future-date tests are measured against
# unless a caller passes another one.
DEFAULT_AS_OF = dt.date(2025, 1, 1)


def as_date(value: dt.date | str | None) -> dt.date:
    """Accept a date, an ISO string or None (the default reference date)."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def load_time() -> dt.datetime:
    """One timestamp per load run, stamped on every table it writes."""
    return dt.datetime.now().replace(microsecond=0)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage cuts and staged tables must live where every executor can read
    them, so a machine-local temporary folder is never used.  The setting is
    read from the session; it is an error when the cluster names none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example on HDFS or object storage)"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A fresh folder under the shared root, unique to this call."""
    return "/".join([shared_root(spark), *parts, uuid.uuid4().hex])


def stable_path(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root that stays the same across restarts."""
    return "/".join([shared_root(spark), *parts])
