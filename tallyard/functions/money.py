"""Exact decimal arithmetic for monetary amounts.

Amounts remain decimals until presentation. A floating-point sum depends on task completion order,
and could misclassify a renewal at the same price as a tiny expansion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import DecimalType

# An amount of scale 2 times a rate of scale 6 has scale 8. Four digits of headroom below Spark's
# maximum precision of 38 let totals be added and subtracted without losing scale.
USD = DecimalType(34, 8)


def to_usd(amount_col: str, rate_col: str = "rate_to_usd") -> Column:
    """Convert an amount to USD without rounding."""
    return col(amount_col) * col(rate_col)


def amount_or_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0))


def usd_total(amount: Column | str) -> Column:
    """Return the exact sum, or null if there are no non-null amounts."""
    return F.sum(amount).cast(USD)


def usd_total_or_zero(amount: Column | str) -> Column:
    """Return the exact sum, or 0 if there are no non-null amounts."""
    return amount_or_zero(usd_total(amount))
