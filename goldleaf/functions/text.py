"""Text cleansing expressions.

Every rule here is a plain Spark Column expression, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker written where a code cannot be decoded.
UNKNOWN = "N/A"

# Marital status codes of the CRM system and their meaning.
MARITAL_STATUS = {"S": "Single", "M": "Married"}

# Gender codes of the CRM system.  Full words are not accepted there.
CRM_GENDER = {"F": "Female", "M": "Male"}

# Gender values of the ERP system: codes and full words.
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Product line codes.
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# Country codes that are spelled out; other country values are kept as sent.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_code(c: Column | str) -> Column:
    """A code with surrounding spaces removed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def decode(c: Column | str, mapping: Mapping[str, str], default: Column | str | None = UNKNOWN) -> Column:
    """Map a code to its meaning after trimming and upper-casing it.

    Values that are not in ``mapping`` (NULL included) give ``default``,
    which may itself be a column, so a decoder can fall back to the input.
    """
    key = normalized_code(c)
    expr = None
    for code, meaning in mapping.items():
        expr = (F.when(key == F.lit(code), F.lit(meaning)) if expr is None
                else expr.when(key == F.lit(code), F.lit(meaning)))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def decode_marital(c: Column | str) -> Column:
    return decode(c, MARITAL_STATUS)


def decode_crm_gender(c: Column | str) -> Column:
    return decode(c, CRM_GENDER)


def decode_erp_gender(c: Column | str) -> Column:
    return decode(c, ERP_GENDER)


def decode_product_line(c: Column | str) -> Column:
    return decode(c, PRODUCT_LINE)


def normalize_country(c: Column | str) -> Column:
    """Spell out country codes; blank or NULL is unknown; keep anything else.

    Values other than the known codes keep their original case and
    leading spaces, as the source sent them.
    """
    raw = _col(c)
    key = normalized_code(raw)
    spelled = decode(raw, COUNTRY_CODES, default=raw)
    return F.when(raw.isNull() | (key == F.lit("")), F.lit(UNKNOWN)).otherwise(spelled)


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading, case-sensitive ``prefix``."""
    raw = _col(c)
    return F.when(raw.startswith(prefix), F.substring(raw, len(prefix) + 1, 1 << 30)).otherwise(raw)


def strip_separator(c: Column | str, separator: str = "-") -> Column:
    """Remove every occurrence of ``separator``."""
    return F.replace(_col(c), F.lit(separator), F.lit(""))


def is_untrimmed(c: Column | str) -> Column:
    """True when a value has leading or trailing spaces; NULL never is."""
    raw = _col(c)
    return F.coalesce(raw != F.trim(raw), F.lit(False))


def full_name(first: Column | str, last: Column | str, pad_to: int | None = None) -> Column:
    """First name, a space, last name; a missing part counts as empty.

    ``pad_to`` pads each present part with spaces to that width first, as
    fixed-width text columns of the source system would.
    """
    def part(c: Column | str) -> Column:
        value = _col(c)
        if pad_to is not None:
            value = F.when(F.length(value) < pad_to, F.rpad(value, pad_to, " ")).otherwise(value)
        return F.coalesce(value, F.lit(""))

    return F.concat(part(first), F.lit(" "), part(last))


def split_category_id(prd_key: Column | str) -> Column:
    """Category id: the first five characters of the key, hyphens as underscores."""
    return F.replace(F.substring(_col(prd_key), 1, 5), F.lit("-"), F.lit("_"))


def split_product_number(prd_key: Column | str) -> Column:
    """Product number: the key from its seventh character on."""
    return F.substring(_col(prd_key), 7, 1 << 30)


def prefer_source(primary: Column | str, fallback: Column | str, unknown: str = UNKNOWN,
                  as_written: bool = False) -> Column:
    """Take ``primary`` unless it is unknown, then ``fallback``, then unknown.

    ``as_written`` reproduces the original rule, which tested for a
    lower-case marker that cleansing never writes, so the fallback never
    applies and ``primary`` is returned as it is.
    """
    if as_written:
        return F.coalesce(F.nullif(_col(primary), F.lit(unknown.lower())), _col(fallback), F.lit(unknown))
    return F.coalesce(F.nullif(_col(primary), F.lit(unknown)), _col(fallback), F.lit(unknown))
