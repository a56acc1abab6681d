"""Business analyses over the star schema.

Inputs are the sales fact ``f``, the product dimension ``p`` and the
customer dimension ``c``.  Wherever a result groups facts by a dimension
attribute, the fact is first aggregated by surrogate key (keys are unique
in their dimension, so this is exact) and only the per-key aggregates meet
the dimension.  The fact itself is never shuffled whole for a lookup, and
partial aggregation before each shuffle keeps hot keys cheap.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.functions import (
    completed_months,
    completed_years,
    cost_range,
    customer_segment,
    percent_of,
    vs_average,
    vs_previous,
)
from goldleaf.operators import lookup_join, rank_at_most, top_k
from goldleaf.plans.silver import silver_sales_columns
from goldleaf.settings import scratch_path


def _asc(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _sum_long(c: str) -> Column:
    return F.sum(c).cast("long")


def dated(f: DataFrame) -> DataFrame:
    """Fact rows that carry an order date."""
    return f.where(F.col("order_date").isNotNull())


# ---------------------------------------------------------------- dimensions

def countries(c: DataFrame) -> DataFrame:
    """Distinct customer countries, sorted, NULL last."""
    return c.select("country").distinct().orderBy(*_asc("country"))


def product_hierarchy(p: DataFrame) -> DataFrame:
    """Distinct category, subcategory and product name triples, sorted."""
    cols = ("category", "subcategory", "product_name")
    return p.select(*cols).distinct().orderBy(*_asc(*cols))


# ---------------------------------------------------------------- date ranges

def order_date_range(f: DataFrame) -> DataFrame:
    """First and last order date and the completed months between them."""
    bounds = f.agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return bounds.select(
        "first_order_date", "last_order_date",
        completed_months("first_order_date", "last_order_date").cast("int").alias("order_range_months"),
    )


def customer_age_range(c: DataFrame, as_of: dt.date) -> DataFrame:
    """Oldest and youngest birthdate with completed years at ``as_of``."""
    bounds = c.agg(F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate"))
    return bounds.select(
        "oldest_birthdate",
        completed_years("oldest_birthdate", as_of).alias("oldest_age"),
        "youngest_birthdate",
        completed_years("youngest_birthdate", as_of).alias("youngest_age"),
    )


# ---------------------------------------------------------------- measures

def total_sales(f: DataFrame) -> DataFrame:
    return f.agg(_sum_long("sales_amount").alias("total_sales"))


def total_quantity(f: DataFrame) -> DataFrame:
    return f.agg(_sum_long("quantity").alias("total_quantity"))


def average_price(f: DataFrame) -> DataFrame:
    """Mean line price, each line counting once whatever its quantity."""
    return f.agg(F.avg("price").cast("double").alias("avg_price"))


def order_line_count(f: DataFrame) -> DataFrame:
    return f.agg(F.count("order_number").alias("total_orders"))


def order_count(f: DataFrame) -> DataFrame:
    return f.agg(F.count_distinct("order_number").alias("total_orders"))


def product_count(p: DataFrame) -> DataFrame:
    """Product rows with a name; repeated names count each time."""
    return p.agg(F.count("product_name").alias("total_products"))


def customer_count(c: DataFrame) -> DataFrame:
    return c.agg(F.count(F.lit(1)).alias("total_customers"))


def buying_customer_count(f: DataFrame) -> DataFrame:
    return f.agg(F.count_distinct("customer_key").alias("total_customers"))


def key_metrics(f: DataFrame, p: DataFrame, c: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """The six headline measures, or those of them in ``names``, as (measure_name, measure_value) rows.

    Each table is scanned once by a single aggregate; the one-row results
    are turned into rows and stacked.
    """
    measures = [
        (f, {"Total Sales": F.sum("sales_amount"), "Total Quantity": F.sum("quantity"), "Average Price": F.avg("price"),
             "Total Orders": F.count_distinct("order_number")}),
        (p, {"Total Products": F.count_distinct("product_name")}),
        (c, {"Total Customers": F.count(F.lit(1))}),
    ]
    stacked = []
    for table, known in measures:
        wanted = [value.cast("double").alias(name) for name, value in known.items() if names is None or name in names]
        if wanted:
            stacked.append(table.agg(*wanted).unpivot([], None, "measure_name", "measure_value"))
    return reduce(DataFrame.unionByName, stacked)


# ---------------------------------------------------------------- magnitudes

def _count_by(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).orderBy(F.col(name).desc(), *_asc(key))


def customers_by_country(c: DataFrame) -> DataFrame:
    return _count_by(c, "country", "total_customers")


def customers_by_gender(c: DataFrame) -> DataFrame:
    return _count_by(c, "gender", "total_customers")


def products_by_category(p: DataFrame) -> DataFrame:
    return _count_by(p, "category", "total_products")


def avg_cost_by_category(p: DataFrame) -> DataFrame:
    out = p.groupBy("category").agg(F.avg("cost").cast("double").alias("avg_cost"))
    return out.orderBy(F.col("avg_cost").desc_nulls_first(), *_asc("category"))


def _per_key(f: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Fact aggregated by one surrogate key (NULL key is one group)."""
    return f.groupBy(key).agg(*aggs)


def _with_product(per_product: DataFrame, p: DataFrame, *cols: str) -> DataFrame:
    return per_product.join(p.select("product_key", *cols), "product_key", "left")


def _with_customer(per_customer: DataFrame, c: DataFrame, *cols: str) -> DataFrame:
    return per_customer.join(c.select("customer_key", *cols), "customer_key", "left")


def revenue_by_category(f: DataFrame, p: DataFrame) -> DataFrame:
    """Sales per category; facts without a product join the NULL category."""
    per_product = _per_key(f, "product_key", F.sum("sales_amount").alias("s"))
    out = _with_product(per_product, p, "category").groupBy("category").agg(_sum_long("s").alias("total_revenue"))
    return out.orderBy(F.col("total_revenue").desc_nulls_first(), *_asc("category"))


def revenue_by_customer(f: DataFrame, c: DataFrame) -> DataFrame:
    """Sales per customer key with the customer's name."""
    per_customer = _per_key(f, "customer_key", _sum_long("sales_amount").alias("total_revenue"))
    out = _with_customer(per_customer, c, "first_name", "last_name")
    return out.select("customer_key", "first_name", "last_name", "total_revenue").orderBy(
        F.col("total_revenue").desc_nulls_first(), *_asc("customer_key"))


def units_by_country(f: DataFrame, c: DataFrame) -> DataFrame:
    """Units per customer country; facts without a customer join the NULL country."""
    per_customer = _per_key(f, "customer_key", F.sum("quantity").alias("q"))
    out = _with_customer(per_customer, c, "country").groupBy("country").agg(_sum_long("q").alias("total_sold_items"))
    return out.orderBy(F.col("total_sold_items").desc_nulls_first(), *_asc("country"))


# ---------------------------------------------------------------- rankings

def revenue_by_product_name(f: DataFrame, p: DataFrame) -> DataFrame:
    """Sales per product name: versions sharing a name pool together."""
    per_product = _per_key(f, "product_key", F.sum("sales_amount").alias("s"))
    return _with_product(per_product, p, "product_name").groupBy("product_name").agg(
        _sum_long("s").alias("total_revenue"))


def top_products(f: DataFrame, p: DataFrame, k: int = 5) -> DataFrame:
    """The k product names with the highest sales (NULL totals first)."""
    return top_k(revenue_by_product_name(f, p), k,
                 [F.col("total_revenue").desc_nulls_first(), F.col("product_name").asc_nulls_last()])


def ranked_products(f: DataFrame, p: DataFrame, k: int = 5) -> DataFrame:
    """Product names whose sales rank is at most k, ties kept."""
    ranked = rank_at_most(revenue_by_product_name(f, p), k, "total_revenue", "rank_products")
    return ranked.select("product_name", "total_revenue", F.col("rank_products").cast("int")).orderBy(
        "rank_products", *_asc("product_name"))


def bottom_products(f: DataFrame, p: DataFrame, k: int = 5) -> DataFrame:
    """The k sold product names with the lowest sales (NULL totals last)."""
    return top_k(revenue_by_product_name(f, p), k,
                 [F.col("total_revenue").asc_nulls_last(), F.col("product_name").asc_nulls_last()])


def top_customers(f: DataFrame, c: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest sales, the no-customer group included."""
    per_customer = _per_key(f, "customer_key", _sum_long("sales_amount").alias("total_revenue"))
    best = top_k(per_customer, k, [F.col("total_revenue").desc_nulls_first(), F.col("customer_key").asc_nulls_last()])
    out = _with_customer(best, c, "first_name", "last_name")
    return out.select("customer_key", "first_name", "last_name", "total_revenue").orderBy(
        F.col("total_revenue").desc_nulls_first(), *_asc("customer_key"))


def least_active_customers(f: DataFrame, c: DataFrame, k: int = 3) -> DataFrame:
    """The k customer keys with the fewest distinct orders."""
    per_customer = _per_key(f, "customer_key", F.count_distinct("order_number").alias("total_orders"))
    fewest = top_k(per_customer, k, [F.col("total_orders").asc(), F.col("customer_key").asc_nulls_last()])
    out = _with_customer(fewest, c, "first_name", "last_name")
    return out.select("customer_key", "first_name", "last_name", "total_orders").orderBy(
        "total_orders", *_asc("customer_key"))


# ---------------------------------------------------------------- change over time

def _monthly(f: DataFrame, *keys: Column) -> DataFrame:
    return dated(f).groupBy(*keys).agg(
        _sum_long("sales_amount").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        _sum_long("quantity").alias("total_quantity"),
    )


def sales_by_year_month(f: DataFrame) -> DataFrame:
    out = _monthly(f, F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
    return out.orderBy("order_year", "order_month")


def sales_by_month_start(f: DataFrame) -> DataFrame:
    return _monthly(f, F.trunc("order_date", "month").alias("order_date")).orderBy("order_date")


def sales_by_month_label(f: DataFrame) -> DataFrame:
    """Monthly sales by label; a label is written once per month, not once per line."""
    return sales_by_month_start(f).withColumn("order_date", F.date_format("order_date", "yyyy-MM"))


def cumulative_sales(f: DataFrame, grain: str = "year") -> DataFrame:
    """Sales per period with a running total and an expanding mean of mean prices.

    Only one row per period reaches the running window, so gathering the
    periods in one task is cheap.
    """
    if grain not in ("year", "month"):
        raise ValueError("grain must be 'year' or 'month'")
    periods = dated(f).groupBy(F.trunc("order_date", grain).alias("order_date")).agg(
        _sum_long("sales_amount").alias("total_sales"), F.avg("price").alias("avg_price"))
    running = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return periods.select(
        "order_date",
        "total_sales",
        F.sum("total_sales").over(running).cast("long").alias("running_total_sales"),
        F.avg("avg_price").over(running).cast("double").alias("moving_average_price"),
    ).orderBy("order_date")


def _against_own_years(yearly: DataFrame, key: str, *attributes: str) -> DataFrame:
    """``current_sales`` per year and ``key`` against the key's own mean and its previous year with sales."""
    by_group = Window.partitionBy(key)
    by_group_year = by_group.orderBy("order_year")
    compared = yearly.select(
        "order_year", key, *attributes, "current_sales",
        F.avg("current_sales").over(by_group).cast("double").alias("avg_sales"),
        F.lag("current_sales").over(by_group_year).alias("py_sales"),
    )
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_py = F.col("current_sales") - F.col("py_sales")
    return compared.select(
        F.col("order_year").cast("int"), key, *attributes, "current_sales", "avg_sales",
        diff_avg.cast("double").alias("diff_avg"),
        vs_average(diff_avg).alias("avg_change"),
        "py_sales",
        diff_py.cast("long").alias("diff_py"),
        vs_previous(diff_py).alias("py_change"),
    ).orderBy(*_asc(key), "order_year")


def _yearly_per_key(f: DataFrame, key: str) -> DataFrame:
    """Dated sales summed per surrogate key and year, before any dimension is joined."""
    return dated(f).groupBy(key, F.year("order_date").alias("order_year")).agg(_sum_long("sales_amount").alias("s"))


def _year_over_year(per_key: DataFrame, attribute: str) -> DataFrame:
    """Yearly sales per dimension attribute against its own mean and its previous year with sales."""
    yearly = per_key.groupBy("order_year", attribute).agg(_sum_long("s").alias("current_sales"))
    return _against_own_years(yearly, attribute)


def product_year_over_year(f: DataFrame, p: DataFrame) -> DataFrame:
    """Each product name's yearly sales against its own mean and its previous year with sales."""
    return _year_over_year(_with_product(_yearly_per_key(f, "product_key"), p, "product_name"), "product_name")


def product_month_over_month(f: DataFrame, p: DataFrame) -> DataFrame:
    """Each product name's monthly sales against its own mean and its previous month with sales."""
    per_key = dated(f).groupBy("product_key", F.trunc("order_date", "month").alias("order_month")).agg(
        F.sum("sales_amount").alias("s"))
    monthly = _with_product(per_key, p, "product_name").groupBy("order_month", "product_name").agg(
        _sum_long("s").alias("current_sales"))
    by_name = Window.partitionBy("product_name")
    compared = monthly.withColumns({
        "avg_sales": F.avg("current_sales").over(by_name).cast("double"),
        "pm_sales": F.lag("current_sales").over(by_name.orderBy("order_month")),
    })
    diff_avg = F.col("current_sales") - F.col("avg_sales")
    diff_pm = F.col("current_sales") - F.col("pm_sales")
    return compared.select(
        "order_month", "product_name", "current_sales", "avg_sales", diff_avg.alias("diff_avg"),
        vs_average(diff_avg).alias("avg_change"), "pm_sales", diff_pm.alias("diff_pm"),
        vs_previous(diff_pm).alias("pm_change"),
    ).orderBy(*_asc("product_name"), "order_month")


def category_year_over_year(f: DataFrame, p: DataFrame) -> DataFrame:
    """Each category's yearly sales against its own mean and its previous year with sales."""
    return _year_over_year(_with_product(_yearly_per_key(f, "product_key"), p, "category"), "category")


def country_year_over_year(f: DataFrame, c: DataFrame) -> DataFrame:
    """Each customer country's yearly sales against its own mean and its previous year with sales."""
    return _year_over_year(_with_customer(_yearly_per_key(f, "customer_key"), c, "country"), "country")


def customer_year_over_year(f: DataFrame, c: DataFrame) -> DataFrame:
    """Each customer's yearly sales against their own mean and their previous year with sales.

    Sales without a customer are one group with neither key nor number.
    """
    yearly = _yearly_per_key(f, "customer_key").withColumnRenamed("s", "current_sales")
    return _against_own_years(_with_customer(yearly, c, "customer_number"), "customer_key", "customer_number")


def revenue_vs_order_volume(f: DataFrame, p: DataFrame) -> DataFrame:
    """Each category's yearly revenue change, split into order count and order size.

    The volume effect values the change in orders at last year's revenue per
    order; the value effect is the change in revenue per order over this
    year's orders.  Together they are the whole change.  The fact is reduced
    to one row per product, year and order before it meets the products.
    """
    per_order = dated(f).groupBy("product_key", F.year("order_date").alias("order_year"), "order_number").agg(
        F.sum("sales_amount").alias("s"))
    yearly = _with_product(per_order, p, "category").groupBy("order_year", "category").agg(
        F.coalesce(_sum_long("s"), F.lit(0)).cast("long").alias("total_sales"),
        F.count_distinct("order_number").alias("total_orders"),
    ).withColumn("sales_per_order", F.col("total_sales") / F.nullif("total_orders", F.lit(0)))
    earlier = Window.partitionBy("category").orderBy("order_year")

    def change(column: str) -> Column:
        return F.col(column) - F.lag(column).over(earlier)

    return yearly.select(
        F.col("order_year").cast("int"), "category", "total_sales", "total_orders", "sales_per_order",
        change("total_sales").alias("sales_change"),
        (change("total_orders") * F.lag("sales_per_order").over(earlier)).alias("volume_effect"),
        (change("sales_per_order") * F.col("total_orders")).alias("value_effect"),
    ).orderBy(*_asc("category"), "order_year")


# ---------------------------------------------------------------- segments and shares

def product_cost_bands(p: DataFrame) -> DataFrame:
    banded = p.select(cost_range("cost").alias("cost_range"))
    return _count_by(banded, "cost_range", "total_products")


def customer_spend(f: DataFrame) -> DataFrame:
    """Spend and order-history length (completed months) per customer key."""
    return f.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("spend"),
        completed_months(F.min("order_date"), F.max("order_date")).alias("lifespan"),
    )


def customer_segments(f: DataFrame) -> DataFrame:
    """Buying customers per segment; undated sales count toward spend."""
    segmented = customer_spend(f).select("customer_key", customer_segment("lifespan", "spend").alias("customer_segment"))
    out = segmented.groupBy("customer_segment").agg(F.count("customer_key").alias("total_customers"))
    return out.orderBy(F.col("total_customers").desc(), *_asc("customer_segment"))


def category_share(f: DataFrame, p: DataFrame) -> DataFrame:
    """Each category's sales and its percentage of all sales, to 2 decimals.

    The grand total is a window over the handful of category rows only.
    """
    per_category = revenue_by_category(f, p).withColumnRenamed("total_revenue", "total_sales")
    overall = F.sum("total_sales").over(Window.partitionBy()).cast("long")
    with_total = per_category.select("category", "total_sales", overall.alias("overall_sales"))
    share = percent_of("total_sales", "overall_sales", 2)
    return with_total.select("category", "total_sales", "overall_sales",
                             share.alias("percentage_of_total")).orderBy(
        F.col("total_sales").desc_nulls_first(), *_asc("category"))


# ---------------------------------------------------------------- regions and cohorts

def sales_by_country_month(f: DataFrame, c: DataFrame) -> DataFrame:
    """Monthly sales, units and distinct buyers per customer country, from dated sales.

    The fact is first reduced to one row per customer key and month, so
    only those partial sums meet the customer dimension; counting the keys
    of a (country, month) group then counts distinct buyers.  Sales without
    a customer fall into the NULL country.
    """
    per_customer_month = dated(f).groupBy(
        "customer_key", F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")
    ).agg(F.sum("sales_amount").alias("s"), F.sum("quantity").alias("q"))
    with_country = _with_customer(per_customer_month, c, "country")
    out = with_country.groupBy("country", "order_year", "order_month").agg(
        _sum_long("s").alias("total_sales"),
        F.count("customer_key").alias("total_customers"),
        _sum_long("q").alias("total_quantity"),
    )
    return out.select(
        "country", F.col("order_year").cast("int"), F.col("order_month").cast("int"),
        "total_sales", "total_customers", "total_quantity",
    ).orderBy(*_asc("country"), "order_year", "order_month")


def cohort_retention(f: DataFrame) -> DataFrame:
    """Share of each monthly customer cohort that buys again in later months.

    A customer's cohort is the month of their first dated order.  For every
    cohort and every month offset in which some of its customers bought,
    the result gives the active customers, the cohort size and their ratio.
    Only distinct (customer, month) pairs are shuffled, and the cohort sizes
    are one row per cohort.
    """
    activity = dated(f).where(F.col("customer_key").isNotNull()).select(
        "customer_key", F.trunc("order_date", "month").alias("active_month")).distinct()
    cohorts = activity.groupBy("customer_key").agg(F.min("active_month").alias("cohort_month"))
    months_since = (
        (F.year("active_month") - F.year("cohort_month")) * 12 + F.month("active_month") - F.month("cohort_month")
    )
    active = activity.join(cohorts, "customer_key").groupBy(
        "cohort_month", months_since.cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    ).orderBy("cohort_month", "months_since")


def order_fulfilment_days(f: DataFrame) -> DataFrame:
    """How many days order lines took from order to shipping, per order year.

    One row per order year and number of days between order and ship date
    (NULL when the ship date is missing), with its lines and their share of
    the year's dated lines.  The distribution is an aggregate, so no year's
    lines are ever gathered in one place.
    """
    per_day = dated(f).groupBy(
        F.year("order_date").cast("int").alias("order_year"),
        F.datediff("shipping_date", "order_date").alias("days_to_ship"),
    ).agg(F.count(F.lit(1)).alias("lines"))
    year_total = F.sum("lines").over(Window.partitionBy("order_year"))
    return per_day.select(
        "order_year", "days_to_ship", "lines", (F.col("lines") / year_total).alias("share_of_year"),
    ).orderBy("order_year", *_asc("days_to_ship"))


def due_date_adherence(f: DataFrame) -> DataFrame:
    """Lines shipped after their due date, per order year.

    One row per order year of the dated lines: all lines, the lines shipped
    after their due date, their share, and the mean and largest number of
    days they were late.  A line missing either date is not counted as late.
    """
    late = F.col("shipping_date") > F.col("due_date")
    days_late = F.when(late, F.datediff("shipping_date", "due_date"))
    per_year = dated(f).groupBy(F.year("order_date").cast("int").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("shipped_late"),
        F.avg(days_late).cast("double").alias("avg_days_late"),
        F.max(days_late).alias("max_days_late"),
    )
    return per_year.select(
        "order_year", "lines", "shipped_late", (F.col("shipped_late") / F.col("lines")).alias("late_share"),
        "avg_days_late", "max_days_late",
    ).orderBy("order_year")


# ---------------------------------------------------------------- margins, baskets and reconciliation

def margin_by_category(sales: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Yearly gross margin per category, at the unit cost valid on each order date.

    Takes silver tables, because the cost of a superseded product version
    is not in the product dimension.  Lines are summed per product and day
    first, so a product sold very often is a few rows when it meets its
    versions.  Lines without a version count in ``total_sales`` only.
    """
    amount = F.col("sls_sales")
    per_day = sales.where(F.col("sls_order_dt").isNotNull()).groupBy("sls_prd_key", "sls_order_dt").agg(
        F.sum(amount).alias("s"), F.sum(F.when(amount.isNotNull(), F.col("sls_quantity"))).alias("q"))
    names = categories.select(F.col("id").alias("cat_id"), F.col("cat").alias("category"))
    versions = products.select("prd_key", "cat_id", "prd_cost", "prd_start_dt", "prd_end_dt").join(names, "cat_id", "left")
    valid = ((F.col("sls_prd_key") == F.col("prd_key")) & (F.col("prd_start_dt") <= F.col("sls_order_dt"))
             & (F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= F.col("sls_order_dt"))))
    matched = F.col("prd_key").isNotNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("long")

    return per_day.join(versions, valid, "left").groupBy(
        F.year("sls_order_dt").cast("int").alias("order_year"), "category",
    ).agg(
        total(F.col("s")).alias("total_sales"),
        total(F.when(matched, F.col("s"))).alias("costed_sales"),
        total(F.col("q") * F.col("prd_cost")).alias("total_cost"),
    ).withColumn("gross_margin", F.col("costed_sales") - F.col("total_cost")).orderBy("order_year", *_asc("category"))


def products_bought_together(raw_sales: DataFrame) -> DataFrame:
    """Pairs of products that share orders, and how much more often than by chance.

    Repeated lines are removed before orders meet themselves, so only
    different products of one order form pairs.  A lift of 1 is chance.
    """
    baskets = raw_sales.select(F.col("sls_ord_num").alias("o"), F.col("sls_prd_key").alias("p")).where("o is not null").distinct()
    orders = baskets.agg(F.count_distinct("o")).scalar()
    per_product = baskets.where("p is not null").groupBy("p").agg(F.count("*").alias("n"))
    pairs = (baskets.withColumnRenamed("p", "product_a").join(baskets.withColumnRenamed("p", "product_b"), "o")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    counted = (pairs.join(per_product.select(F.col("p").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
               .join(per_product.select(F.col("p").alias("product_b"), F.col("n").alias("orders_b")), "product_b"))
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * orders / by_chance).alias("lift"))


def reconcile_sales(raw_sales: DataFrame, f: DataFrame) -> DataFrame:
    """Lines and revenue per order year as received, as cleaned and in the star schema.

    Raw and cleaned amounts come from one scan; only yearly sums are brought
    together.  Lines without a usable order date are the NULL year.
    """
    lines = raw_sales.select(F.col("sls_sales").alias("__raw"), *silver_sales_columns())
    cleaned = lines.groupBy(F.year("sls_order_dt").alias("order_year")).agg(
        F.count("*").alias("bronze_lines"), F.count("*").alias("silver_lines"),
        F.sum("__raw").alias("bronze_amount"), F.sum("sls_sales").alias("silver_amount"))
    gold = f.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count("*").alias("gold_lines"), F.sum("sales_amount").alias("gold_amount"),
        F.count_if(F.col("product_key").isNull()).alias("lines_without_product"),
        F.count_if(F.col("customer_key").isNull()).alias("lines_without_customer"))
    names = ("bronze_lines", "silver_lines", "gold_lines", "bronze_amount", "silver_amount", "gold_amount",
             "lines_without_product", "lines_without_customer")
    sums = cleaned.unionByName(gold, allowMissingColumns=True).groupBy("order_year").agg(
        *(F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names))
    return sums.select(
        F.col("order_year").cast("int"), *names[:6],
        (F.col("silver_amount") - F.col("bronze_amount")).alias("repair_change"),
        (F.col("gold_amount") - F.col("silver_amount")).alias("join_change"), *names[6:],
    ).orderBy(*_asc("order_year"))


def _cube_counts(lines: DataFrame, levels: dict[str, str], id_column: str, name: str) -> DataFrame:
    """Distinct ids at every level of subtotals.

    The few different places where an id occurs are gathered first, so an id
    is shuffled once and not once per level.  Ids with the same places count
    together.
    """
    def cells(kept: tuple[str, ...]) -> Column:
        return F.array_distinct(F.transform("places", lambda place: F.struct(
            *[(place[c] if c in kept else F.lit(None).cast(lines.schema[c].dataType)).alias(c) for c in levels],
            *[F.lit(c not in kept).alias(flag) for c, flag in levels.items()])))

    subsets = [kept for size in range(len(levels) + 1) for kept in itertools.combinations(levels, size)]
    places = lines.where(F.col(id_column).isNotNull()).groupBy(id_column).agg(F.sort_array(F.collect_set(F.struct(*levels))).alias("places"))
    alike = places.groupBy("places").agg(F.count("*").alias(name))
    return (alike.select(F.explode(F.flatten(F.array(*map(cells, subsets)))).alias("cell"), name)
            .groupBy("cell").agg(F.sum(name).alias(name)).select("cell.*", name))


def sales_cube(f: DataFrame) -> DataFrame:
    """Sales, units, orders and buyers for every combination of year, country and category.

    Where a level of subtotals leaves a column out, its ``all_`` flag is true;
    a NULL without the flag is a value of its own (undated sales, unknown
    customers or products).

    ``f`` holds the fact with the ``country`` and ``category`` of its lines.
    They are stored, since sums, orders and buyers each read them.  Subtotals
    of sums are added up from the finest ones.
    """
    levels = {"order_year": "all_years", "country": "all_countries", "category": "all_categories"}
    lines = f.select(F.year("order_date").alias("order_year"), "country", "category", "order_number", "customer_key", "sales_amount", "quantity")
    path = scratch_path(f.sparkSession, "goldleaf", "cube")
    lines.write.parquet(path)
    lines = f.sparkSession.read.schema(lines.schema).parquet(path)

    measures = ("total_sales", "total_quantity")
    finest = lines.groupBy(*levels).agg(F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"))
    sums = finest.cube(*levels).agg(*[(F.grouping(column) == 1).alias(flag) for column, flag in levels.items()],
                                    *[F.sum(m).cast("long").alias(m) for m in measures])
    cells = (sums.unionByName(_cube_counts(lines, levels, "order_number", "total_orders"), allowMissingColumns=True)
             .unionByName(_cube_counts(lines, levels, "customer_key", "total_customers"), allowMissingColumns=True))
    return cells.groupBy(*levels, *levels.values()).agg(
        *[F.sum(m).alias(m) for m in measures],
        *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in ("total_orders", "total_customers")])
