"""Likely customers, frequent baskets, quarantined lines and visits, against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from goldleaf.plans.baskets import frequent_baskets
from goldleaf.plans.matching import match_unlinked_customers
from goldleaf.plans.quarantine import quarantine_sales, with_problems
from goldleaf.streaming.sessions import run_sessions_stream
from tests.conftest import as_bag


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_unlinked_numbers_find_the_nearest_customer(spark):
    rng = random.Random(3)
    made_up = ["".join(rng.choice("AB12") for _ in range(rng.randint(1, 5))) for _ in range(150)]  # made up for the test
    customers = [*made_up[:70], "AW-1", "aw1", "NASNAS7", "", "AW00011000", None]
    cids = [*made_up[40:], "A W1", "NAS7", "-", "AW0001100", "AW00011001", "AW00011001", "AW99", None]

    def comparable(number: str) -> str:
        return number.upper().replace(" ", "").replace("-", "").removeprefix("NAS")

    known, asked = set(customers) - {None}, set(cids) - {None}
    expected = []
    for cid in asked - known:
        near = {}
        for number in known - asked:
            near.setdefault(edits(comparable(cid), comparable(number)), []).append(number)
        least = min(near)
        found = near[least] if least <= 1 else []
        expected.append(("erp", cid, found[0] if len(found) == 1 else None, least if found else None, len(found)))
    frame = match_unlinked_customers(spark.createDataFrame([(c,) for c in customers], "cst_key string"),
                                     {"erp": spark.createDataFrame([(c,) for c in cids], "cid string")})
    assert as_bag(frame.collect()) == as_bag(expected)
    assert {row[3] for row in expected} == {None, 0, 1}


@pytest.mark.parametrize("min_orders", [1, 3, 5, 1000])
def test_frequent_baskets_equal_brute_force(spark, min_orders):
    rng = random.Random(5)
    lines = [(f"SO{rng.randint(1, 40)}", rng.choice(["a", "A", " a", "b", "c", "dé", "e"])) for _ in range(160)]
    lines += [*lines[:20], ("SO1", None), (None, "a")]
    orders: dict[str, set[str]] = {}
    for order, product in lines:
        if order and product:
            orders.setdefault(order, set()).add(product)
    counts = Counter(s for items in orders.values() for size in range(3, len(items) + 1)
                     for s in itertools.combinations(sorted(items), size))
    found = frequent_baskets(spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string"), min_orders).collect()
    assert len(found) == len({tuple(r["products"]) for r in found})
    assert {tuple(r["products"]): r["orders_together"] for r in found} == {s: n for s, n in counts.items() if n >= min_orders}


def test_each_line_is_either_quarantined_or_accepted(spark, tmp_path):
    good = ("SO1", "P1", 1, 20240105, 20240106, 20240107, 10, 2, 5)
    lines = [good, good,
             ("SO2", "P1", 1, 20240231, 20240106, 20240107, 10, 2, 5),
             ("SO3", "P1", 1, 20240105, -1234567, 0, 10, 2, 5),
             ("SO4", "p1", 9, 0, 0, 0, None, 0, None),
             ("SO5", "P1", 1, 20240105, None, 123, None, 2, 5)]
    schema = ("sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt int, sls_ship_dt int, sls_due_dt int, "
              "sls_sales int, sls_quantity int, sls_price int")
    products = spark.createDataFrame([("P1",), ("P1",), ("P2",)], "prd_key string")
    customers = spark.createDataFrame([(1,), (2,)], "cst_id long")
    found = quarantine_sales(spark.createDataFrame(lines, schema), products, customers, str(tmp_path))
    assert {r["sls_ord_num"]: r["problems"] for r in found.collect()} == {
        "SO2": ["impossible date", "no order date"],
        "SO3": ["impossible date"],
        "SO4": ["no order date", "no amount", "unknown product", "unknown customer"]}
    accepted = spark.read.parquet(f"{tmp_path}/accepted").collect()
    assert sorted((r["sls_ord_num"], r["sls_order_dt"], r["sls_sales"]) for r in accepted) == [
        ("SO1", dt.date(2024, 1, 5), 10)] * 2 + [("SO5", dt.date(2024, 1, 5), 10)]


def test_lines_are_not_shuffled_to_meet_many_customers(spark):
    lines = spark.createDataFrame([("P1", 1), ("P1", -1), ("P1", None)], "sls_prd_key string, sls_cust_id int").selectExpr(
        "*", *[f"20240105 as {c}" for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt")], "2 as sls_sales", "1 as sls_quantity", "2 as sls_price")
    marked = with_problems(lines, spark.createDataFrame([("P1",)], "prd_key string"), spark.range(3_000_000).withColumnRenamed("id", "cst_id"))
    assert "SortMergeJoin" not in marked._jdf.queryExecution().executedPlan().toString()
    assert {r["sls_cust_id"]: r["problems"] for r in marked.collect()} == {1: [], -1: ["unknown customer"], None: ["unknown customer"]}


def test_late_events_join_and_merge_visits(spark, tmp_path):
    start = dt.datetime(2024, 3, 1, 12)
    minute = dt.timedelta(minutes=1)
    first = [(1, start, 7), (2, start + 50 * minute, 7), (2, start + 50 * minute, 7), (3, start, 8), (4, None, 7), (5, start, None)]
    late = [(6, start + 25 * minute, 7), (7, start + 30 * minute, 8), (8, start + 60 * minute + dt.timedelta(microseconds=1), 8)]
    feed = tmp_path / "feed"
    feed.mkdir()

    def deliver(name: str, rows: list[tuple]) -> list[tuple]:
        columns = list(zip(*rows))
        pq.write_table(pa.table({"event_id": pa.array(columns[0], pa.int64()), "ts": pa.array(columns[1], pa.timestamp("us")),
                                 "user_id": pa.array(columns[2], pa.int64())}), feed / name)
        return as_bag(run_sessions_stream(spark, str(feed), str(tmp_path / "visits"), str(tmp_path / "checkpoint")).collect())

    assert deliver("0.parquet", first) == as_bag([
        (7, start, start, 1), (7, start + 50 * minute, start + 50 * minute, 1), (8, start, start, 1)])
    expected = as_bag([(7, start, start + 50 * minute, 3), (8, start, start + 30 * minute, 2), (8, late[2][1], late[2][1], 1)])
    assert deliver("1.parquet", late) == expected
    again = run_sessions_stream(spark, str(feed), str(tmp_path / "visits"), str(tmp_path / "checkpoint"))
    assert as_bag(again.collect()) == expected
