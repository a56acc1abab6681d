"""Column expressions used by the warehouse operators."""

from goldleaf.functions.amounts import (
    breaks_identity,
    int_div,
    mean_rounded,
    percent_of,
    repair_price,
    repair_sales,
)
from goldleaf.functions.dates import (
    completed_months,
    completed_years,
    invalid_int_date,
    null_after,
    parse_int_date,
)
from goldleaf.functions.labels import (
    age_group,
    change_label,
    cost_range,
    customer_segment,
    product_segment,
    vs_average,
    vs_previous,
)
from goldleaf.functions.text import (
    UNKNOWN,
    decode,
    decode_crm_gender,
    decode_erp_gender,
    decode_marital,
    decode_product_line,
    full_name,
    is_untrimmed,
    normalize_country,
    prefer_source,
    split_category_id,
    split_product_number,
    strip_prefix,
    strip_separator,
)

__all__ = [
    "UNKNOWN",
    "age_group",
    "breaks_identity",
    "change_label",
    "completed_months",
    "completed_years",
    "cost_range",
    "customer_segment",
    "decode",
    "decode_crm_gender",
    "decode_erp_gender",
    "decode_marital",
    "decode_product_line",
    "full_name",
    "int_div",
    "invalid_int_date",
    "is_untrimmed",
    "mean_rounded",
    "normalize_country",
    "null_after",
    "parse_int_date",
    "percent_of",
    "prefer_source",
    "product_segment",
    "repair_price",
    "repair_sales",
    "split_category_id",
    "split_product_number",
    "strip_prefix",
    "strip_separator",
    "vs_average",
    "vs_previous",
]
