"""Top-k and rank filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order.

    Spark plans this as a per-partition top-k followed by a merge of at
    most ``k`` rows per partition, so no task sees the whole input.
    """
    return df.orderBy(*order_by).limit(k)


def rank_at_most(df: DataFrame, k: int, value: str, name: str, descending: bool = True) -> DataFrame:
    """Rows whose rank by ``value`` is at most ``k``, ties included.

    The rank is 1 plus the number of rows with a strictly better value; a
    NULL value ranks above every number when descending.  Filtering on the
    rank lets Spark cut each partition to its best ``k`` ranks before
    gathering them.
    """
    order = F.col(value).desc_nulls_first() if descending else F.col(value).asc_nulls_last()
    ranked = df.withColumn(name, F.rank().over(Window.orderBy(order)))
    return ranked.where(F.col(name) <= k)
