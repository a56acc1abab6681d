"""Dense surrogate keys numbered in a global order, computed in parallel."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from goldleaf.settings import scratch_path

# monotonically_increasing_id() keeps the partition index in the upper
# 31 bits and the row's position within its partition in the lower 33.
_POSITION_BITS = 33

OFFSET_SCHEMA = T.StructType([
    T.StructField("__slice", T.IntegerType(), False),
    T.StructField("__offset", T.LongType(), False),
])


@dataclass(frozen=True)
class Numbered:
    """A numbered table and its exact row count."""

    frame: DataFrame
    rows: int


def dense_key(df: DataFrame, order_by: Sequence[Column], name: str, partitions: int | None = None) -> Numbered:
    """Number the rows 1..N in ``order_by`` order, as ``row_number()`` over a
    global window would, without moving every row to one task.

    1. Range-partition on the full ordering and sort within partitions, so
       slice ``i`` holds a contiguous, sorted run of the order.  Ranges are
       cut on every ordering column, so one hot leading value is still
       spread over several slices.
    2. Record each row's slice and position as columns and write the rows
       to a table in the shared checkpoint folder.  Range bounds come from
       sampling, so the layout is stored rather than recomputed: a lost
       executor then re-reads the table and keys never change.  The write
       observes the exact row count at no extra cost.
    3. Key = rows in all earlier slices + position + 1.  The per-slice
       counts come from one aggregate over the stored slice column; only
       one row per slice reaches the driver, and the offsets go back to the
       executors as a broadcast table.

    Rows that tie on every ordering column share out their keys in any
    order.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(partitions, *order_by) if partitions else df.repartitionByRange(*order_by)
    part = F.spark_partition_id()
    laid_out = ranged.sortWithinPartitions(*order_by).select(
        "*",
        part.alias("__slice"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), _POSITION_BITS)).alias("__pos"),
    )
    path = scratch_path(spark, "goldleaf", "numbered")
    observation = Observation("numbered-rows")
    laid_out.observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    rows = int(observation.get["rows"])

    stored = spark.read.parquet(path)
    sizes = sorted(tuple(r) for r in stored.groupBy("__slice").agg(F.count(F.lit(1))).collect())
    offsets, running = [], 0
    for slice_id, size in sizes:
        offsets.append((slice_id, running))
        running += size
    offset_table = spark.createDataFrame(offsets, OFFSET_SCHEMA)
    numbered = stored.join(F.broadcast(offset_table), "__slice").select(
        (F.col("__offset") + F.col("__pos") + F.lit(1)).alias(name), *df.columns)
    return Numbered(numbered, rows)
