"""Properties of the DataFrame operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from goldleaf.operators import (
    dense_key,
    keep_latest,
    lookup_join,
    rank_at_most,
    rebuilt_end,
    top_k,
)
from goldleaf.operators.joins import estimated_bytes, hot_keys
from tests.conftest import as_bag


@pytest.mark.parametrize("partitions", [1, 3, 8, 17])
def test_dense_key_equals_global_row_number(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.choice([None, 1, 2, 3, 3, 3, 7]), rng.choice(["a", "b", None]), i) for i in range(400)]
    # One hot leading value holding a third of the rows.
    rows += [(5, "hot", 1000 + i) for i in range(200)]
    df = spark.createDataFrame(rows, "k int, s string, id int").repartition(5)
    order = [F.col("k").asc_nulls_last(), F.col("s").asc_nulls_last(), F.col("id").asc_nulls_last()]
    numbered = dense_key(df, order, "key", partitions=partitions)
    assert numbered.rows == len(rows)
    expected = df.withColumn("key", F.row_number().over(Window.orderBy(*order)).cast("long"))
    got = sorted(tuple(r) for r in numbered.frame.select("key", "k", "s", "id").collect())
    want = sorted(tuple(r) for r in expected.select("key", "k", "s", "id").collect())
    assert got == want


def test_dense_key_keeps_every_row_and_spreads_hot_values(spark):
    df = spark.range(0, 5000).select((F.col("id") % 2).alias("hot"), "id")
    numbered = dense_key(df, [F.col("hot").asc(), F.col("id").asc()], "key", partitions=8)
    keys = [r.key for r in numbered.frame.select("key").collect()]
    assert sorted(keys) == list(range(1, 5001))
    plan = numbered.frame._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_dense_key_on_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    numbered = dense_key(df, [F.col("k").asc()], "key")
    assert numbered.rows == 0 and numbered.frame.count() == 0


def test_keep_latest_prefers_null_dates_and_breaks_ties(spark):
    rows = [
        (1, "b", dt.date(2020, 1, 1)),
        (1, "a", dt.date(2021, 1, 1)),
        (1, "c", None),
        (2, "z", dt.date(2022, 1, 1)),
        (2, "y", dt.date(2022, 1, 1)),
        (2, None, dt.date(2022, 1, 1)),
        (None, "n", dt.date(2023, 1, 1)),
        (None, "m", None),
    ]
    df = spark.createDataFrame(rows, "id int, v string, d date")
    kept = {r.id: r.v for r in keep_latest(df, ["id"], "d", ["v"]).collect()}
    assert kept == {1: "c", 2: "y"}
    with_null = {r.id: (r.v, r.flag) for r in keep_latest(df, ["id"], "d", ["v"], drop_null_keys=False,
                                                          flag="flag").collect()}
    assert with_null == {1: ("c", 1), 2: ("y", 1), None: ("m", 1)}


def test_rebuilt_validity(spark):
    rows = [
        ("K1", 1, dt.date(2019, 3, 1)), ("K1", 2, dt.date(2020, 3, 1)),
        ("K2", 4, dt.date(2018, 1, 1)), ("K2", 3, dt.date(2018, 1, 1)), ("K2", 5, dt.date(2019, 1, 1)),
        ("K3", 6, dt.date(2020, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "k string, id int, start date")
    got = {r.id: r.end for r in df.select("id", rebuilt_end("k", F.col("start"), "start", "id").alias("end")).collect()}
    assert got == {1: dt.date(2020, 2, 29), 2: None, 3: dt.date(2017, 12, 31), 4: dt.date(2018, 12, 31), 5: None, 6: None}


def test_rank_keeps_ties(spark):
    df = spark.createDataFrame([(n, v) for n, v in zip("abcdefg", [9, 8, 7, 6, 5, 5, 4])], "name string, v long")
    got = sorted((r.name, r.rank) for r in rank_at_most(df, 5, "v", "rank").collect())
    assert got == [("a", 1), ("b", 2), ("c", 3), ("d", 4), ("e", 5), ("f", 5)]
    with_null = spark.createDataFrame([("x", None), ("y", 3), ("z", 1)], "name string, v long")
    assert [r.name for r in rank_at_most(with_null, 1, "v", "rank").collect()] == ["x"]


def test_top_k_order(spark):
    df = spark.createDataFrame([("a", 5), ("b", None), ("c", 7), ("d", 7)], "n string, v long")
    got = top_k(df, 3, [F.col("v").desc_nulls_first(), F.col("n").asc_nulls_last()]).collect()
    assert [r.n for r in got] == ["b", "c", "d"]


def test_lookup_join_broadcasts_only_small_known_lookups(spark):
    facts = spark.range(0, 1000).select((F.col("id") % 10).alias("k"), "id")
    lookup = spark.range(0, 10).select(F.col("id").alias("k"), F.lit("x").alias("label"))
    small = lookup_join(facts, lookup, "k", lookup_rows=10)
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    assert small.count() == 1000
    assert estimated_bytes(lookup, 10 ** 9) > 64 * 1024 * 1024
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = lookup_join(facts, lookup, "k", lookup_rows=10 ** 9)
        assert "BroadcastHashJoin" not in big._jdf.queryExecution().executedPlan().toString()
        assert big.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_hot_keys_are_salted_and_every_row_still_joins(spark):
    # One key holds a third of the rows; the lookup is treated as too big to broadcast.
    facts = spark.range(0, 30000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 97 == 1, F.lit(None))
        .otherwise(F.col("id") % 500).alias("k"), "id")
    lookup = spark.range(0, 400).select(F.col("id").alias("lk"), (F.col("id") * 10).alias("v"))
    lookup = lookup.unionByName(spark.createDataFrame([(7, -1)], "lk long, v long"))
    assert 7 in hot_keys(facts, "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = lookup_join(facts, lookup, F.col("k") == F.col("lk"), "left", lookup_rows=401, limit_bytes=0,
                             keys=("k", "lk"))
        plain = facts.join(lookup, F.col("k") == F.col("lk"), "left")
        assert salted.columns == plain.columns
        assert as_bag(salted.collect()) == as_bag(plain.collect())
        plan = salted._jdf.queryExecution().executedPlan().toString()
        assert "__lsalt" in plan and "BroadcastHashJoin" not in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
