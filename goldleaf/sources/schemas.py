"""Declared schemas of the six raw extracts.

Every column is nullable: the sources promise nothing, and cleansing is
where their defects get handled.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STRING, BIGINT, INT = T.StringType(), T.LongType(), T.IntegerType()
DATE, TIMESTAMP = T.DateType(), T.TimestampNTZType()

CRM_CUST_INFO = _schema(
    ("cst_id", BIGINT), ("cst_key", STRING), ("cst_firstname", STRING), ("cst_lastname", STRING),
    ("cst_marital_status", STRING), ("cst_gndr", STRING), ("cst_create_date", DATE),
)

CRM_PRD_INFO = _schema(
    ("prd_id", BIGINT), ("prd_key", STRING), ("prd_nm", STRING), ("prd_cost", INT),
    ("prd_line", STRING), ("prd_start_dt", TIMESTAMP), ("prd_end_dt", TIMESTAMP),
)

CRM_SALES_DETAILS = _schema(
    ("sls_ord_num", STRING), ("sls_prd_key", STRING), ("sls_cust_id", BIGINT),
    ("sls_order_dt", INT), ("sls_ship_dt", INT), ("sls_due_dt", INT),
    ("sls_sales", INT), ("sls_quantity", INT), ("sls_price", INT),
)

ERP_CUST_AZ12 = _schema(("cid", STRING), ("bdate", DATE), ("gen", STRING))

ERP_LOC_A101 = _schema(("cid", STRING), ("cntry", STRING))

ERP_PX_CAT_G1V2 = _schema(("id", STRING), ("cat", STRING), ("subcat", STRING), ("maintenance", STRING))

# The extracts in load order: CRM first, then ERP.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_px_cat_g1v2": ERP_PX_CAT_G1V2,
}

LOAD_TIME = ("dwh_create_date", TIMESTAMP)

# Silver tables: the cleansed extracts, each stamped with its load time.
SILVER_SCHEMAS: dict[str, T.StructType] = {
    "silver_customers": _schema(*[(f.name, f.dataType) for f in CRM_CUST_INFO.fields], LOAD_TIME),
    "silver_products": _schema(
        ("prd_id", BIGINT), ("cat_id", STRING), ("prd_key", STRING), ("prd_nm", STRING), ("prd_cost", INT),
        ("prd_line", STRING), ("prd_start_dt", DATE), ("prd_end_dt", DATE), LOAD_TIME,
    ),
    "silver_sales": _schema(
        ("sls_ord_num", STRING), ("sls_prd_key", STRING), ("sls_cust_id", BIGINT),
        ("sls_order_dt", DATE), ("sls_ship_dt", DATE), ("sls_due_dt", DATE),
        ("sls_sales", INT), ("sls_quantity", INT), ("sls_price", INT), LOAD_TIME,
    ),
    "silver_locations": _schema(*[(f.name, f.dataType) for f in ERP_LOC_A101.fields], LOAD_TIME),
    "silver_demographics": _schema(*[(f.name, f.dataType) for f in ERP_CUST_AZ12.fields], LOAD_TIME),
    "silver_categories": _schema(*[(f.name, f.dataType) for f in ERP_PX_CAT_G1V2.fields], LOAD_TIME),
}

# Gold tables: the star schema.
GOLD_SCHEMAS: dict[str, T.StructType] = {
    "dim_customers": _schema(
        ("customer_key", BIGINT), ("customer_id", BIGINT), ("customer_number", STRING), ("first_name", STRING),
        ("last_name", STRING), ("country", STRING), ("marital_status", STRING), ("gender", STRING),
        ("birthdate", DATE), ("create_date", DATE),
    ),
    "dim_products": _schema(
        ("product_key", BIGINT), ("product_id", BIGINT), ("product_number", STRING), ("product_name", STRING),
        ("category_id", STRING), ("category", STRING), ("subcategory", STRING), ("maintenance", STRING),
        ("cost", INT), ("product_line", STRING), ("start_date", DATE),
    ),
    "fact_sales": _schema(
        ("order_number", STRING), ("product_key", BIGINT), ("customer_key", BIGINT), ("order_date", DATE),
        ("shipping_date", DATE), ("due_date", DATE), ("sales_amount", INT), ("quantity", INT), ("price", INT),
    ),
}

# Silver table names and the extract each one is cleansed from.
SILVER_SOURCES: dict[str, str] = {
    "silver_customers": "crm_cust_info",
    "silver_products": "crm_prd_info",
    "silver_sales": "crm_sales_details",
    "silver_locations": "erp_loc_a101",
    "silver_demographics": "erp_cust_az12",
    "silver_categories": "erp_px_cat_g1v2",
}

GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
