"""Keep the newest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    newest_by: str,
    tie_break: Sequence[str] = (),
    drop_null_keys: bool = True,
    flag: str | None = None,
) -> DataFrame:
    """One row per key: the one with the newest ``newest_by`` value.

    A NULL ``newest_by`` counts as newer than any value.  Rows that are
    equally new are ordered by ``tie_break`` ascending with NULL last, so
    the result is deterministic.  With ``drop_null_keys`` rows whose key is
    NULL are removed first; otherwise they form one group of their own.
    ``flag`` names an optional integer column holding the row's position,
    which is 1 on every kept row.

    The filter on ``row_number() == 1`` lets Spark keep only each key's
    winner per partition before the shuffle, so a key holding a large share
    of the rows does not travel whole to one task.
    """
    if drop_null_keys:
        cond: Column | None = None
        for k in keys:
            cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
        if cond is not None:
            df = df.where(cond)
    order = [F.col(newest_by).desc_nulls_first()] + [F.col(c).asc_nulls_last() for c in tie_break]
    window = Window.partitionBy(*keys).orderBy(*order)
    position = "__position"
    ranked = df.withColumn(position, F.row_number().over(window)).where(F.col(position) == 1)
    if flag:
        return ranked.withColumnRenamed(position, flag)
    return ranked.drop(position)
