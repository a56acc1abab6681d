"""Hand-worked cases for each cleansing rule and label band.

Inputs are small rows built here, odd ones included; the expected values
were worked out from the rules, not by running the code.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from goldleaf.functions import (
    age_group,
    completed_months,
    completed_years,
    cost_range,
    customer_segment,
    decode_crm_gender,
    decode_erp_gender,
    decode_marital,
    decode_product_line,
    full_name,
    int_div,
    is_untrimmed,
    mean_rounded,
    normalize_country,
    null_after,
    parse_int_date,
    percent_of,
    prefer_source,
    product_segment,
    repair_price,
    repair_sales,
    split_category_id,
    split_product_number,
    strip_prefix,
    strip_separator,
    vs_average,
    vs_previous,
)
from goldleaf.sources.extracts import to_bronze

# raw sales, quantity, raw price -> repaired sales, repaired price
SALES_REPAIRS = [
    (60, 2, 30, 60, 30),       # already consistent
    (None, 2, 30, 60, 30),     # missing amount
    (-60, 2, 30, 60, 30),      # non-positive amount
    (70, 2, 30, 60, 30),       # price wins a disagreement
    (60, 2, -30, 60, 30),      # negative price
    (70, 2, -30, 60, 35),      # price comes from the raw amount
    (61, 2, None, 61, 30),     # integer division
    (60, 2, 0, 0, 30),         # zero price wipes out a good amount
    (None, 2, -30, 60, None),  # price is not simply made positive
    (-61, 2, None, None, -30),  # truncation toward zero
    (60, 0, None, 60, None),   # zero quantity
    (None, 2, None, None, None),  # nothing to derive from
]


def _values(spark, schema, rows, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_sales_repair(spark):
    df = spark.createDataFrame([r[:3] for r in SALES_REPAIRS], "s int, q int, p int")
    got = df.select(repair_sales("s", "q", "p").alias("s2"), repair_price("s", "q", "p").alias("p2")).collect()
    assert [(r.s2, r.p2) for r in got] == [(r[3], r[4]) for r in SALES_REPAIRS]


def test_repaired_types_stay_int(spark):
    df = spark.createDataFrame([(1, 1, 1)], "s int, q int, p int")
    out = df.select(repair_sales("s", "q", "p"), repair_price("s", "q", "p"))
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "int"]


def test_int_div_truncates_and_guards_zero(spark):
    got = _values(spark, "a int, b int", [(-61, 2), (61, 2), (7, 0), (None, 3)], int_div("a", "b"))
    assert got == [-30, 30, None, None]


def test_gender_and_marital_decoders(spark):
    rows = [(" f",), ("Female",), (None,), ("m ",), ("MALE",), ("",), ("X",)]
    assert _values(spark, "g string", rows, decode_crm_gender("g")) == [
        "Female", "N/A", "N/A", "Male", "N/A", "N/A", "N/A"]
    assert _values(spark, "g string", rows, decode_erp_gender("g")) == [
        "Female", "Female", "N/A", "Male", "Male", "N/A", "N/A"]
    marital = [(" s",), ("m",), ("Single",), (None,), ("",)]
    assert _values(spark, "m string", marital, decode_marital("m")) == ["Single", "Married", "N/A", "N/A", "N/A"]


def test_product_line_decoder(spark):
    rows = [("M ",), ("r",), (" S",), ("t",), (None,), ("",), ("X",)]
    assert _values(spark, "l string", rows, decode_product_line("l")) == [
        "Mountain", "Road", "Other Sales", "Touring", "N/A", "N/A", "N/A"]


def test_country_normalization_keeps_unknown_values_as_sent(spark):
    rows = [(" de",), ("USA",), ("",), (None,), (" peru",), ("us ",), ("   ",)]
    assert _values(spark, "c string", rows, normalize_country("c")) == [
        "Germany", "United States", "N/A", "N/A", " peru", "United States", "N/A"]


def test_key_split(spark):
    df = spark.createDataFrame([("AA-BB-XY-001",), ("CC-DD",)], "k string")
    got = df.select(split_category_id("k"), split_product_number("k")).collect()
    assert [tuple(r) for r in got] == [("AA_BB", "XY-001"), ("CC_DD", "")]


def test_int_dates(spark):
    rows = [(20200229,), (0,), (5489,), (None,), (-1234567,)]
    assert _values(spark, "d int", rows[:4], parse_int_date("d")) == [dt.date(2020, 2, 29), None, None, None]
    with pytest.raises(PySparkException):
        _values(spark, "d int", [(20100230,)], parse_int_date("d"))
    assert _values(spark, "d int", [(20100230,)], parse_int_date("d", lenient=True)) == [None]


def test_prefix_and_separator(spark):
    rows = [("NASK1",), ("nasK1",), ("KNAS1",), ("NAS",), (None,)]
    assert _values(spark, "c string", rows, strip_prefix("c", "NAS")) == ["K1", "nasK1", "KNAS1", "", None]
    assert _values(spark, "c string", [("CU-1-2",), ("CU12",)], strip_separator("c")) == ["CU12", "CU12"]


def test_future_dates_become_null(spark):
    as_of = dt.date(2020, 6, 15)
    rows = [(as_of,), (as_of + dt.timedelta(days=1),), (dt.date(1900, 1, 1),), (None,)]
    assert _values(spark, "d date", rows, null_after("d", as_of)) == [as_of, None, dt.date(1900, 1, 1), None]


def test_completed_months_and_years(spark):
    rows = [
        (dt.date(2023, 1, 31), dt.date(2023, 2, 28)),
        (dt.date(2020, 2, 29), dt.date(2021, 2, 28)),
        (dt.date(2019, 1, 31), dt.date(2020, 2, 29)),
        (dt.date(2020, 3, 1), dt.date(2020, 3, 1)),
        (dt.date(2021, 2, 28), dt.date(2020, 2, 29)),
        (None, dt.date(2020, 1, 1)),
    ]
    assert _values(spark, "a date, b date", rows, completed_months("a", "b")) == [0, 11, 12, 0, -12, None]
    years = [(dt.date(1990, 6, 16), dt.date(2020, 6, 15)), (dt.date(1990, 6, 15), dt.date(2020, 6, 15))]
    assert _values(spark, "a date, b date", years, completed_years("a", "b")) == [29, 30]


def test_untrimmed_and_names(spark):
    rows = [(" a",), ("a ",), ("a",), (None,), ("\ta",)]
    assert _values(spark, "s string", rows, is_untrimmed("s")) == [True, True, False, False, False]
    names = [("Ann", "Lee"), (None, "Lee"), ("Ann", None), (None, None)]
    assert _values(spark, "f string, l string", names, full_name("f", "l")) == ["Ann Lee", " Lee", "Ann ", " "]


def test_prefer_source(spark):
    rows = [("N/A", "Female"), ("Male", "Female"), ("N/A", None), ("Female", None)]
    assert _values(spark, "p string, f string", rows, prefer_source("p", "f")) == ["Female", "Male", "N/A", "Female"]


def test_label_bands(spark):
    costs = [(99,), (100,), (500,), (501,), (1000,), (1001,), (None,)]
    assert _values(spark, "c int", costs, cost_range("c")) == [
        "Below 100", "100-500", "100-500", "500-1000", "500-1000", "Above 1000", "Above 1000"]
    seg = [(12, 5001), (12, 5000), (11, 9000), (None, 9000), (24, None)]
    assert _values(spark, "l int, s long", seg, customer_segment("l", "s")) == ["VIP", "Regular", "New", "New", "New"]
    sales = [(9999,), (10000,), (50000,), (50001,), (None,)]
    assert _values(spark, "s long", sales, product_segment("s")) == [
        "Low-Performer", "Mid-Range", "Mid-Range", "High-Performer", "Low-Performer"]
    ages = [(19,), (20,), (29,), (30,), (49,), (50,), (None,)]
    assert _values(spark, "a int", ages, age_group("a")) == [
        "Under 20", "20-29", "20-29", "30-39", "40-49", "50 and above", "50 and above"]
    diffs = [(1.5,), (-2.0,), (0.0,), (None,)]
    assert _values(spark, "d double", diffs, vs_average("d")) == ["Above Avg", "Below Avg", "Avg", "Avg"]
    assert _values(spark, "d double", diffs, vs_previous("d")) == ["Increase", "Decrease", "No Change", "No Change"]


def test_percentages_round_halves_away_from_zero(spark):
    rows = [(1, 8), (-1, 8), (1, 3), (2, 3), (0, 5), (5, 0), (12345, 100000)]
    got = _values(spark, "p long, w long", rows, percent_of("p", "w", 2))
    assert got == [12.5, -12.5, 33.33, 66.67, 0.0, None, 12.35]


def test_mean_rounding_is_stable_at_halves(spark):
    rows = [(0.25,), (0.35,), (1.05,), (2.04999999996,), (None,)]
    assert _values(spark, "m double", rows, mean_rounded("m", 1)) == [0.3, 0.4, 1.1, 2.0, None]


def test_bronze_trims_only_trailing_spaces(spark):
    # Made-up extract rows with padding as fixed-width sources send it.
    df = spark.createDataFrame([("  a  ", 1), ("   ", 2), (None, 3), ("\tb ", 4)], "s string, n int")
    assert [r.s for r in to_bronze(df).collect()] == ["  a", "", None, "\tb"]
