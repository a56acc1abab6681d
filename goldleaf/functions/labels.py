"""Label rules that band a measure into a named segment.

The first matching rule wins; thresholds are parameters with the
business defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def change_label(diff: Column | str, up: str, down: str, flat: str) -> Column:
    """``up`` for a positive difference, ``down`` for a negative one, else ``flat``."""
    d = _col(diff)
    return F.when(d > 0, F.lit(up)).when(d < 0, F.lit(down)).otherwise(F.lit(flat))


def vs_average(diff: Column | str) -> Column:
    return change_label(diff, "Above Avg", "Below Avg", "Avg")


def vs_previous(diff: Column | str) -> Column:
    return change_label(diff, "Increase", "Decrease", "No Change")


def cost_range(cost: Column | str, low: int = 100, mid: int = 500, high: int = 1000) -> Column:
    """Cost band: below 100, 100-500, 500-1000, above 1000 (NULL lands last)."""
    c = _col(cost)
    return (
        F.when(c < low, F.lit(f"Below {low}"))
        .when(c.between(low, mid), F.lit(f"{low}-{mid}"))
        .when(c.between(mid, high), F.lit(f"{mid}-{high}"))
        .otherwise(F.lit(f"Above {high}"))
    )


def customer_segment(lifespan: Column | str, spend: Column | str, months: int = 12, vip_spend: int = 5000) -> Column:
    """VIP: long history and high spend; Regular: long history; else New."""
    life, s = _col(lifespan), _col(spend)
    return (
        F.when((life >= months) & (s > vip_spend), F.lit("VIP"))
        .when((life >= months) & (s <= vip_spend), F.lit("Regular"))
        .otherwise(F.lit("New"))
    )


def age_group(age: Column | str) -> Column:
    """Age band in decades; an unknown age falls into the last band."""
    a = _col(age)
    return (
        F.when(a < 20, F.lit("Under 20"))
        .when(a.between(20, 29), F.lit("20-29"))
        .when(a.between(30, 39), F.lit("30-39"))
        .when(a.between(40, 49), F.lit("40-49"))
        .otherwise(F.lit("50 and above"))
    )


def product_segment(sales: Column | str, high: int = 50000, mid: int = 10000) -> Column:
    """High-Performer above ``high``, Mid-Range from ``mid``, else Low-Performer."""
    s = _col(sales)
    return (
        F.when(s > high, F.lit("High-Performer"))
        .when(s >= mid, F.lit("Mid-Range"))
        .otherwise(F.lit("Low-Performer"))
    )
