"""Exact decimal arithmetic for money columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.schemas import MONEY_MEAN


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def mean_half_up(total, count, result_type: T.DecimalType = MONEY_MEAN) -> Column:
    """total / count in decimal, rounded half up to the result type's scale.

    Null when count is zero. Decimal division in Spark rounds half up, and the
    final cast rounds half up again only at the target scale.
    """
    total, count = _col(total), _col(count)
    return F.try_divide(total, count.cast(T.DecimalType(20, 0))).cast(result_type)


def percent_half_up(part, whole, scale: int = 4, precision: int = 7) -> Column:
    """100 * part / whole as DECIMAL(precision, scale), half up; null on zero."""
    part, whole = _col(part), _col(whole)
    ratio = F.try_divide(
        part.cast(T.DecimalType(20, 0)) * F.lit(100).cast(T.DecimalType(3, 0)),
        whole.cast(T.DecimalType(20, 0)),
    )
    return ratio.cast(T.DecimalType(precision, scale))
