"""Gold layer: the customer and product dimensions and the sales fact."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.functions import prefer_source
from goldleaf.operators import Numbered, dense_key, is_small, lookup_join

# Ordering that numbers the customer dimension.
CUSTOMER_KEY_ORDER = ("customer_id", "country", "gender", "birthdate")

# Ordering that numbers the product dimension.
PRODUCT_KEY_ORDER = ("start_date", "product_number", "product_id")

CUSTOMER_COLUMNS = (
    "customer_key", "customer_id", "customer_number", "first_name", "last_name", "country",
    "marital_status", "gender", "birthdate", "create_date",
)

PRODUCT_COLUMNS = (
    "product_key", "product_id", "product_number", "product_name", "category_id", "category",
    "subcategory", "maintenance", "cost", "product_line", "start_date",
)

FACT_COLUMNS = (
    "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
    "sales_amount", "quantity", "price",
)

# Columns by which a fact's lines were dealt when they met their customers.
# Lines that agree on both lie together, and a customer whose lines have part 0
# has no others, so that much can be counted without moving the lines again.
DEALT_BY = ("dealt_customer", "dealt_part")


def customer_join(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """CRM customers side by side with their ERP demographics and location.

    Both joins are left joins on the customer number, so customers without
    a match stay, and repeated ERP rows repeat the customer.  The two joins
    share the same key, so Spark shuffles each table once.
    """
    c = customers.drop("dwh_create_date").alias("c")
    d = demographics.select(F.col("cid").alias("d_cid"), "bdate", "gen")
    loc = locations.select(F.col("cid").alias("l_cid"), "cntry")
    return (
        c.join(d, F.col("c.cst_key") == F.col("d_cid"), "left")
        .join(loc, F.col("c.cst_key") == F.col("l_cid"), "left")
        .select(
            "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
            "cst_create_date", "bdate", "gen", "cntry",
        )
    )


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  as_written: bool = False) -> DataFrame:
    """Customer dimension rows before numbering.

    ``as_written`` keeps the CRM gender even where it is unknown, as the
    original rule did by accident.
    """
    return customer_join(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen", as_written=as_written).alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame,
                  as_written: bool = False) -> Numbered:
    """Customer dimension numbered by id, then country, gender, birthdate."""
    rows = customer_rows(customers, demographics, locations, as_written)
    order = [F.col(c).asc_nulls_last() for c in CUSTOMER_KEY_ORDER]
    numbered = dense_key(rows, order, "customer_key")
    return Numbered(numbered.frame.select(*CUSTOMER_COLUMNS), numbered.rows)


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions with their category attributes, before numbering.

    The category lookup is small and fixed, but its size is still checked
    before it is broadcast.
    """
    current = products.where(F.col("prd_end_dt").isNull())
    lookup = categories.select(F.col("id").alias("cat_key"), "cat", "subcat", "maintenance")
    joined = lookup_join(current, lookup, current["cat_id"] == lookup["cat_key"], "left",
                         lookup_rows=lookup.count())
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> Numbered:
    """Product dimension numbered by start date, product number and id."""
    rows = product_rows(products, categories)
    order = [F.col(c).asc_nulls_last() for c in PRODUCT_KEY_ORDER]
    numbered = dense_key(rows, order, "product_key")
    return Numbered(numbered.frame.select(*PRODUCT_COLUMNS), numbered.rows)


def fact_sales(sales: DataFrame, products: Numbered, customers: Numbered,
               product_columns: Sequence[str] = (), customer_columns: Sequence[str] = (),
               dealt: bool = False) -> DataFrame:
    """Every cleansed order line with the surrogate keys of its product and customer.

    A line takes the *current* version of its product whatever its date.
    Lines without a match keep a NULL key; a product number filed under two
    categories, or a customer repeated by the dimension join, repeats the
    line once per matching dimension row.  Each dimension is broadcast only
    when its exact row count shows it is small; otherwise the lines of hot
    products or customers are salted, so no single task receives them all.
    Dimension columns that are asked for come along with the keys, so that
    lines need not meet the dimensions a second time.  ``dealt`` adds the
    columns ``DEALT_BY``, if the customers are too many to be broadcast.
    """
    product_keys = products.frame.select("product_key", F.col("product_number").alias("__pn"), *product_columns)
    customer_keys = customers.frame.select("customer_key", F.col("customer_id").alias("__cid"), *customer_columns)
    with_product = lookup_join(sales, product_keys, F.col("sls_prd_key") == F.col("__pn"), "left",
                               lookup_rows=products.rows, keys=("sls_prd_key", "__pn"), counted=sales)
    dealt = dealt and not is_small(customer_keys, customers.rows)
    with_both = lookup_join(with_product, customer_keys, F.col("sls_cust_id") == F.col("__cid"), "left",
                            lookup_rows=customers.rows, keys=("sls_cust_id", "__cid"), counted=sales,
                            part=DEALT_BY[1] if dealt else None)
    return with_both.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *product_columns, *customer_columns,
        *([F.col("sls_cust_id").alias(DEALT_BY[0]), DEALT_BY[1]] if dealt else []),
    )


def linked_in_place(customers: Numbered) -> bool:
    """Whether linking leaves the order lines where they were read, as few customers make it."""
    return is_small(customers.frame.select("customer_key", "customer_id"), customers.rows)


def linked_sales(silver: dict[str, DataFrame]) -> DataFrame:
    """The sales fact without its keys, for measures that use none.

    A line still repeats once per matching dimension row, but the dimensions
    are neither sorted nor numbered: their natural keys are enough.
    """
    products = silver["silver_products"].where(F.col("prd_end_dt").isNull()).join(
        silver["silver_categories"].select(F.col("id").alias("cat_id")), "cat_id", "left").select(
        F.lit(0).alias("product_key"), F.col("prd_key").alias("product_number"))
    customers = customer_join(
        silver["silver_customers"], silver["silver_demographics"], silver["silver_locations"]).select(
        F.lit(0).alias("customer_key"), F.col("cst_id").alias("customer_id"))
    fact = fact_sales(silver["silver_sales"], Numbered(products, products.count()), Numbered(customers, customers.count()))
    return fact.drop("product_key", "customer_key")


@dataclass(frozen=True)
class StarSchema:
    """The three gold tables of one build, whose keys agree."""

    customers: Numbered
    products: Numbered
    fact: DataFrame
    lines: DataFrame  # the cleansed order lines that the fact links

    @property
    def dim_customers(self) -> DataFrame:
        return self.customers.frame

    @property
    def dim_products(self) -> DataFrame:
        return self.products.frame

    @property
    def fact_sales(self) -> DataFrame:
        return self.fact

    def fact_with(self, product_columns: Sequence[str] = (), customer_columns: Sequence[str] = ()) -> DataFrame:
        """The fact with some columns of its products and customers."""
        return fact_sales(self.lines, self.products, self.customers, product_columns, customer_columns)

    @property
    def dealt_fact(self) -> DataFrame:
        """The fact with the columns that tell where its lines lie."""
        return fact_sales(self.lines, self.products, self.customers, dealt=True)


def build_star(silver: dict[str, DataFrame], as_written: bool = False) -> StarSchema:
    """Both dimensions and the fact from the silver tables."""
    customers = dim_customers(silver["silver_customers"], silver["silver_demographics"], silver["silver_locations"],
                              as_written)
    products = dim_products(silver["silver_products"], silver["silver_categories"])
    fact = fact_sales(silver["silver_sales"], products, customers)
    return StarSchema(customers, products, fact, silver["silver_sales"])
