"""Column rules against plain-Python versions of the same rules.

Thousands of random inputs, NULLs and negative values included, are checked
in one Spark job per rule.
"""

from __future__ import annotations

import datetime as dt
import random

from goldleaf.functions import completed_months, int_div, parse_int_date, percent_of, repair_price, repair_sales


def months_by_hand(a: dt.date, b: dt.date) -> int:
    months = (b.year - a.year) * 12 + b.month - a.month
    return months - 1 if b.day < a.day else months


def test_completed_months_match_calendar_arithmetic(spark):
    rng = random.Random(3)
    start = dt.date(1990, 1, 1)
    pairs = [(start + dt.timedelta(days=rng.randrange(15000)), start + dt.timedelta(days=rng.randrange(15000)))
             for _ in range(3000)]
    pairs += [(dt.date(2020, 1, 31), dt.date(2020, 2, 29)), (dt.date(2019, 2, 28), dt.date(2020, 2, 29))]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = [(r.a, r.b, r.m) for r in df.select("a", "b", completed_months("a", "b").alias("m")).collect()]
    assert all(m == months_by_hand(a, b) for a, b, m in got)


def test_integer_dates_match_text_parsing(spark):
    rng = random.Random(5)
    day0 = dt.date(1900, 1, 1)
    values = [int((day0 + dt.timedelta(days=rng.randrange(60000))).strftime("%Y%m%d")) for _ in range(3000)]
    values += [0, 1, 9999999, 100000000, -5, None]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [(r.v, r.d) for r in df.select("v", parse_int_date("v").alias("d")).collect()]
    for v, d in got:
        expected = dt.datetime.strptime(str(v), "%Y%m%d").date() if v is not None and v > 0 and len(str(v)) == 8 else None
        assert d == expected, v


def repair_by_hand(s, q, p):
    product = None if p is None or q is None else q * abs(p)
    sales = product if (s is None or s <= 0 or (p is not None and s != product)) else s
    if p is not None and p > 0:
        price = p
    elif s is None or q is None or q == 0:
        price = None
    else:
        price = int(s / q) if abs(s) < 2 ** 52 else None
    return sales, price


def test_sales_repair_matches_the_rule(spark):
    rng = random.Random(11)
    pick = lambda values: rng.choice(values)
    triples = [(pick([None, 0, -7, 1, 15, 60, 61, 99, 1000]), pick([0, 1, 2, 3, 7]),
                pick([None, -30, -1, 0, 1, 5, 30, 333])) for _ in range(3000)]
    df = spark.createDataFrame(triples, "s int, q int, p int")
    got = df.select("s", "q", "p", repair_sales("s", "q", "p").alias("s2"), repair_price("s", "q", "p").alias("p2"))
    for r in got.collect():
        assert (r.s2, r.p2) == repair_by_hand(r.s, r.q, r.p), (r.s, r.q, r.p)


def test_integer_division_and_percentages_match_exact_arithmetic(spark):
    rng = random.Random(13)
    rows = [(rng.randrange(-10 ** 9, 10 ** 9), rng.choice([0, 1, 3, 7, 10 ** 6, 123457])) for _ in range(3000)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = df.select("a", "b", int_div("a", "b").alias("d"), percent_of("a", "b", 2).alias("pct")).collect()
    for r in got:
        if r.b == 0:
            assert r.d is None and r.pct is None
            continue
        assert r.d == (abs(r.a) // r.b) * (1 if r.a >= 0 else -1)
        hundredths = (2 * 10000 * abs(r.a) + r.b) // (2 * r.b)
        assert r.pct == (1 if r.a > 0 else -1 if r.a < 0 else 0) * hundredths / 100
