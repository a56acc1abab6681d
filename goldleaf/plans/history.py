"""Earlier versions of customers and products, and past sales linked to those of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.operators import Numbered, keep_latest, lookup_join
from goldleaf.plans.loads import Warehouse
from goldleaf.plans.silver import CUSTOMER_TIE_BREAK, cleaned_customers, silver_products, silver_sales
from goldleaf.sources.store import new_run_id

LAYER = "history"

TEXTS = {"cst_key": "customer_number", "cst_firstname": "first_name", "cst_lastname": "last_name",
         "cst_marital_status": "marital_status", "cst_gndr": "gender"}


def customer_history(bronze: DataFrame) -> DataFrame:
    """One row per version of a customer's cleansed record.

    Of records with one date, the one that the customer table would keep
    counts.  A version begins with the first record that differs from the one
    before it and ends the day before the next begins.  Undated records come
    last and have no known beginning.
    """
    one_a_day = keep_latest(bronze.where("cst_id is not null"), ["cst_id", "cst_create_date"], "cst_create_date", CUSTOMER_TIE_BREAK,
                            drop_null_keys=False)
    records = cleaned_customers(one_a_day)
    in_time = Window.partitionBy("cst_id").orderBy(F.col("cst_create_date").asc_nulls_last())
    as_before = F.row_number().over(in_time) > 1
    for text in TEXTS:
        as_before &= F.col(text).eqNullSafe(F.lag(text).over(in_time))
    versions = records.withColumn("as_before", as_before).where("not as_before")
    return versions.select(
        F.col("cst_id").alias("customer_id"),
        F.row_number().over(in_time).alias("version"),
        *[F.col(text).alias(name) for text, name in TEXTS.items()],
        F.col("cst_create_date").alias("valid_from"),
        F.date_sub(F.lead("cst_create_date").over(in_time), 1).alias("valid_to"),
        F.lead(F.lit(True)).over(in_time).isNull().alias("is_current"))


def product_versions(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every cleansed product version with the name of its category."""
    names = categories.select(F.col("id").alias("category_id"), F.col("cat").alias("category"))
    joined = lookup_join(products, names, F.col("cat_id") == F.col("category_id"), "left", lookup_rows=names.count())
    return joined.drop("category_id")


def sales_of_their_time(sales: DataFrame, products: Numbered, customers: Numbered) -> DataFrame:
    """Every cleansed order line with the product version and customer record valid on its order date.

    A customer's first version also stands for the time before it.  A product
    number that is filed under two categories repeats the line.  Lines without
    a date or a match keep NULL in what would be filled.
    """
    ordered = F.col("sls_order_dt")
    of_product = ((F.col("sls_prd_key") == F.col("prd_key")) & (F.col("prd_start_dt") <= ordered)
                  & (F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= ordered)))
    of_customer = ((F.col("sls_cust_id") == F.col("known_id")) & ordered.isNotNull()
                   & ((F.col("version") == 1) | (F.col("valid_from") <= ordered))
                   & (F.col("valid_to").isNull() | (F.col("valid_to") >= ordered)))
    versions = products.frame.select("prd_key", "prd_id", "prd_cost", "category", "prd_start_dt", "prd_end_dt")
    records = customers.frame.select(F.col("customer_id").alias("known_id"), "version", "marital_status", "valid_from", "valid_to")
    linked = lookup_join(sales, versions, of_product, "left", lookup_rows=products.rows, keys=("sls_prd_key", "prd_key"), counted=sales)
    linked = lookup_join(linked, records, of_customer, "left", lookup_rows=customers.rows, keys=("sls_cust_id", "known_id"), counted=sales)
    return linked.select(
        F.col("sls_ord_num").alias("order_number"), ordered.alias("order_date"), F.col("sls_prd_key").alias("product_number"),
        F.col("sls_cust_id").alias("customer_id"), F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"),
        F.col("prd_id").alias("product_id"), "category", F.col("prd_cost").alias("unit_cost"),
        F.col("version").alias("customer_version"), "marital_status")


def build_history(warehouse: Warehouse, bronze: dict[str, DataFrame]) -> DataFrame:
    """Write all product versions, all customer versions and the sales linked to them, and publish the three together."""
    run_id, store = new_run_id(), warehouse.store

    def write(name: str, build) -> Numbered:
        load = store.write_table(run_id, LAYER, name, build)
        return Numbered(store.read_table(LAYER, name, run_id), load.rows_written)

    with store.audit_batch():
        products = write("product_versions", lambda: product_versions(silver_products(bronze["crm_prd_info"]), bronze["erp_px_cat_g1v2"]))
        customers = write("customer_versions", lambda: customer_history(bronze["crm_cust_info"]))
        sales = write("linked_sales", lambda: sales_of_their_time(silver_sales(bronze["crm_sales_details"]), products, customers))
    store.commit(run_id, [LAYER])
    return sales.frame
