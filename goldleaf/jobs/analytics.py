"""Jobs for the business analyses and reports, from the raw extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from goldleaf.jobs.inputs import bronze, customer_dimension, product_dimension, sales_lines, star
from goldleaf.plans import analytics as a
from goldleaf.plans import estimates, forecasts, history
from goldleaf.plans import reports as r
from goldleaf.plans import silver as silver_plans
from goldleaf.plans.baskets import frequent_baskets as frequent_sets
from goldleaf.settings import as_date, scratch_path


def countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer countries."""
    return a.countries(customer_dimension(spark, source_dir))


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct category, subcategory and product name triples."""
    return a.product_hierarchy(product_dimension(spark, source_dir))


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date and the months between."""
    return a.order_date_range(sales_lines(spark, source_dir))


def customer_age_range(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Oldest and youngest customer with ages."""
    return a.customer_age_range(customer_dimension(spark, source_dir, as_of), as_date(as_of))


def total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of all sales amounts."""
    return a.total_sales(sales_lines(spark, source_dir))


def total_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold."""
    return a.total_quantity(sales_lines(spark, source_dir))


def average_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted mean unit price."""
    return a.average_price(sales_lines(spark, source_dir))


def order_line_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with an order number."""
    return a.order_line_count(sales_lines(spark, source_dir))


def order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders."""
    return a.order_count(sales_lines(spark, source_dir))


def product_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products counted by name rows."""
    return a.product_count(product_dimension(spark, source_dir))


def customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension rows."""
    return a.customer_count(customer_dimension(spark, source_dir))


def buying_customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customers with sales."""
    return a.buying_customer_count(star(spark, source_dir).fact_sales)


def key_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six headline measures."""
    s = star(spark, source_dir)
    return a.key_metrics(s.fact_sales, s.dim_products, s.dim_customers)


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.customers_by_country(customer_dimension(spark, source_dir))


def customers_by_gender(spark: SparkSession, source_dir: str, as_written: bool = False) -> DataFrame:
    """Customers per merged gender; ``as_written`` keeps the CRM value as the original rule did."""
    return a.customers_by_gender(customer_dimension(spark, source_dir, as_written=as_written))


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.products_by_category(product_dimension(spark, source_dir))


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.avg_cost_by_category(product_dimension(spark, source_dir))


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per product category, largest first."""
    s = star(spark, source_dir)
    return a.revenue_by_category(s.fact_sales, s.dim_products)


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return a.revenue_by_customer(s.fact_sales, s.dim_customers)


def units_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return a.units_by_country(s.fact_sales, s.dim_customers)


def top_products(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    s = star(spark, source_dir)
    return a.top_products(s.fact_sales, s.dim_products, k)


def ranked_products(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    s = star(spark, source_dir)
    return a.ranked_products(s.fact_sales, s.dim_products, k)


def bottom_products(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    s = star(spark, source_dir)
    return a.bottom_products(s.fact_sales, s.dim_products, k)


def top_customers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    s = star(spark, source_dir)
    return a.top_customers(s.fact_sales, s.dim_customers, k)


def least_active_customers(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    s = star(spark, source_dir)
    return a.least_active_customers(s.fact_sales, s.dim_customers, k)


def sales_by_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.sales_by_year_month(star(spark, source_dir).fact_sales)


def sales_by_month_start(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.sales_by_month_start(star(spark, source_dir).fact_sales)


def sales_by_month_label(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.sales_by_month_label(star(spark, source_dir).fact_sales)


def cumulative_sales(spark: SparkSession, source_dir: str, grain: str = "year") -> DataFrame:
    return a.cumulative_sales(sales_lines(spark, source_dir), grain)


def product_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return a.product_year_over_year(s.fact_sales, s.dim_products)


def product_month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return a.product_month_over_month(s.fact_sales, s.dim_products)


def product_cost_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.product_cost_bands(product_dimension(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return a.customer_segments(star(spark, source_dir).fact_sales)


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    s = star(spark, source_dir)
    return a.category_share(s.fact_sales, s.dim_products)


def report_customers(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None,
                     as_written: bool = False) -> DataFrame:
    """One row per buying customer; ``as_written`` gives the original 14-column form."""
    s = star(spark, source_dir, as_of, as_written)
    return r.report_customers(s.dealt_fact, s.dim_customers, as_date(as_of), as_written)


def report_products(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per sold product."""
    s = star(spark, source_dir, as_of)
    return r.report_products(s.dealt_fact, s.dim_products, as_date(as_of))


def sales_by_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales, units and distinct buyers per customer country."""
    s = star(spark, source_dir)
    return a.sales_by_country_month(s.fact_sales, s.dim_customers)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-order-month cohort buying in each later month."""
    return a.cohort_retention(star(spark, source_dir).fact_sales)


def category_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's yearly sales against its mean and previous year."""
    s = star(spark, source_dir)
    return a.category_year_over_year(s.fact_sales, s.dim_products)


def order_fulfilment_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distribution of days from order to shipping per order year."""
    return a.order_fulfilment_days(sales_lines(spark, source_dir))


def due_date_adherence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines shipped after their due date, per order year."""
    return a.due_date_adherence(sales_lines(spark, source_dir))


def country_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each country's yearly sales against its mean and previous year."""
    s = star(spark, source_dir)
    return a.country_year_over_year(s.fact_sales, s.dim_customers)


def customer_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's yearly sales against their mean and previous year."""
    s = star(spark, source_dir)
    return a.customer_year_over_year(s.fact_sales, s.dim_customers)


def revenue_vs_order_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue change per category, split into order count and order size."""
    s = star(spark, source_dir)
    return a.revenue_vs_order_volume(s.fact_sales, s.dim_products)


def margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly gross margin per category at the costs valid on the order dates."""
    return a.margin_by_category(
        silver_plans.silver_sales(bronze(spark, source_dir, "crm_sales_details")),
        silver_plans.silver_products(bronze(spark, source_dir, "crm_prd_info")),
        silver_plans.silver_categories(bronze(spark, source_dir, "erp_px_cat_g1v2")))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs that share orders, with their lift over chance."""
    return a.products_bought_together(bronze(spark, source_dir, "crm_sales_details"))


def frequent_baskets(spark: SparkSession, source_dir: str, min_orders: int = 5) -> DataFrame:
    """Sets of three or more products that at least ``min_orders`` orders share."""
    return frequent_sets(bronze(spark, source_dir, "crm_sales_details"), min_orders)


def reconcile_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue per year between raw, cleaned and star-schema sales."""
    return a.reconcile_sales(bronze(spark, source_dir, "crm_sales_details"), star(spark, source_dir).fact_sales)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, units, orders and buyers per year, country and category, with all subtotals."""
    return a.sales_cube(star(spark, source_dir).fact_with(["category"], ["country"]))


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer's record with the days it was valid."""
    return history.customer_history(bronze(spark, source_dir, "crm_cust_info"))


def order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of order values per month and year."""
    return estimates.order_value_percentiles(silver_plans.silver_sales(bronze(spark, source_dir, "crm_sales_details")))


def buyers_in_any_period(spark: SparkSession, source_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Estimated buyers from any month to any later one, from daily summaries.

    The summaries are written to ``summary_dir``, by default a new folder
    under ``spark.checkpoint.dir``.
    """
    path = summary_dir or scratch_path(spark, "goldleaf", "daily_buyers")
    lines = silver_plans.silver_sales(bronze(spark, source_dir, "crm_sales_details"))
    estimates.daily_buyers(lines).write.mode("overwrite").parquet(path)
    return estimates.buyers_in_any_period(spark.read.parquet(path))


def forecast_category_sales(spark: SparkSession, source_dir: str, cutoff: dt.date | str = "2024-01-01") -> DataFrame:
    """Monthly sales per category in the year from ``cutoff`` on, forecast and actual."""
    s = star(spark, source_dir)
    return forecasts.forecast_category_sales(s.fact_sales, s.dim_products, as_date(cutoff))


def predict_next_buyers(spark: SparkSession, source_dir: str, cutoff: dt.date | str = "2024-10-01") -> DataFrame:
    """How likely each earlier buyer is to order in the three months from ``cutoff`` on."""
    return forecasts.predict_next_buyers(silver_plans.silver_sales(bronze(spark, source_dir, "crm_sales_details")), as_date(cutoff))
