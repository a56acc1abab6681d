"""Joins of a large table to a lookup whose size is checked first."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup, in estimated bytes, that is shipped whole to every
# executor.  Anything larger is joined by shuffling both sides on the key.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Share of the sampled rows above which one key counts as hot.
HOT_KEY_SHARE = 0.002

# Fraction of the large side sampled to find hot keys.
HOT_KEY_SAMPLE = 0.01

# Tasks a hot key's rows are spread over by salting.
SALT_BUCKETS = 32

# Keys that one task joins if its rows are counted where they lie.  Counting
# holds a record per row in memory, several times the size that rows have in a
# shuffle, by which Spark would otherwise put partitions together.
COUNTED_KEYS_PER_TASK = 20_000

# Width assumed per value when estimating a lookup's size.  Text in the
# sources is at most 50 characters.
_TEXT_BYTES = 56


def _value_bytes(dtype: T.DataType) -> int:
    if isinstance(dtype, T.StringType):
        return _TEXT_BYTES
    if isinstance(dtype, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    if isinstance(dtype, (T.IntegerType, T.DateType, T.FloatType)):
        return 4
    if isinstance(dtype, T.DecimalType):
        return 16
    return 16


def estimated_bytes(df: DataFrame, rows: int) -> int:
    """Rough in-memory size of ``rows`` rows of ``df``'s schema."""
    return rows * (16 + sum(_value_bytes(f.dataType) for f in df.schema.fields))


def is_small(lookup: DataFrame, rows: int, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Whether a lookup of ``rows`` rows is shipped whole to every executor."""
    return estimated_bytes(lookup, rows) <= limit_bytes


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE, fraction: float = HOT_KEY_SAMPLE,
             seed: int = 17) -> list:
    """Keys holding more than ``share`` of a sample of ``df``'s rows.

    Only the key column is scanned, and a fixed fraction of it is sampled.
    No more than ``1 / share`` keys can each hold that share, which bounds
    what comes back to the driver without leaving a hot key out.  The sample
    only steers the plan; every row is still joined.
    """
    observed = Observation(f"sampled-{key}")
    sampled = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    sampled = sampled.observe(observed, F.count(F.lit(1)).alias("n"))
    top = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("c")).orderBy(F.col("c").desc()).limit(math.ceil(1 / share)).collect()
    total = observed.get["n"] if top else 0
    return [r[key] for r in top if total and r["c"] >= max(2, share * total)]


def lookup_join(
    left: DataFrame,
    lookup: DataFrame,
    on: Column | str | Sequence[str],
    how: str = "left",
    lookup_rows: int | None = None,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
    keys: tuple[str, str] | None = None,
    salt_buckets: int = SALT_BUCKETS,
    counted: DataFrame | None = None,
    part: str | None = None,
) -> DataFrame:
    """Join ``left`` to ``lookup``, broadcasting the lookup only when its
    exact row count is known and small enough.

    A broadcast join keeps the large side's partitioning, so hot keys cost
    nothing extra.  Otherwise, when ``keys`` names the (left, lookup) key
    columns and ``on`` is a join condition, hot keys of the large side are
    salted: each of their rows gets one of ``salt_buckets`` salts from a
    hash of its key and position (no other column has to be read), their
    lookup rows are repeated once per salt, and the
    sort-merge join runs on key and salt.  A hot key's rows are then spread
    over ``salt_buckets`` tasks, the large side is read once, and every
    row still meets exactly the lookup rows of its key.  Rows without a key
    match nothing and are spread over all tasks.  ``counted`` holds the rows
    that hot keys are looked for in, if those of ``left`` are costly to make.
    ``part`` names a column to keep that tells how rows were dealt: all rows of
    one key and part lie together, and a key whose part is 0 has no other.  As
    such rows are there to be counted in place, the tasks then grow in number
    with the lookup, and are never put together.
    """
    if lookup_rows is not None and is_small(lookup, lookup_rows, limit_bytes):
        joined = left.join(F.broadcast(lookup), on, how)
        return joined.withColumn(part, F.lit(0).cast("long")) if part else joined
    if keys is None or not isinstance(on, Column):
        return left.join(lookup, on, how)
    left_key, lookup_key = keys
    hot = hot_keys(left if counted is None else counted, left_key)
    left_hot = F.coalesce(F.col(left_key).isin(hot), F.lit(False))
    lookup_hot = F.coalesce(F.col(lookup_key).isin(hot), F.lit(False))
    row_hash = F.xxhash64(F.col(left_key), F.monotonically_increasing_id())
    salted_left = left.withColumn("__lsalt", F.when(F.col(left_key).isNull(), row_hash)
                                  .when(left_hot, F.pmod(row_hash, F.lit(salt_buckets)) + 1).otherwise(0))
    every_salt = F.sequence(F.lit(1).cast("long"), F.lit(salt_buckets).cast("long"))
    salted_lookup = lookup.withColumn(
        "__rsalt", F.explode(F.when(lookup_hot, every_salt).otherwise(F.array(F.lit(0).cast("long")))))
    if part and lookup_rows is not None:
        # The lookup is dealt, not the large side, whose rows follow it; without the join they stay where they are.
        usual = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        salted_lookup = salted_lookup.repartition(max(usual, math.ceil(lookup_rows / COUNTED_KEYS_PER_TASK)), lookup_key, "__rsalt")
    joined = salted_left.join(salted_lookup, on & (F.col("__lsalt") == F.col("__rsalt")), how)
    return (joined.withColumnRenamed("__lsalt", part) if part else joined).drop("__lsalt", "__rsalt")
