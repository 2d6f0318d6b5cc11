"""Calendar attributes of a zone-less timestamp."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def day_of_week_name(c) -> Column:
    """English full weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(_col(c), "EEEE")


def weekday_number(c) -> Column:
    """1 for Monday up to 7 for Sunday."""
    return F.weekday(_col(c)) + F.lit(1)


def calendar_columns(c, with_year: bool = True) -> list[Column]:
    """year, month, day and day_of_week of a timestamp, with no zone shift."""
    c = _col(c)
    cols = [
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
        day_of_week_name(c).alias("day_of_week"),
    ]
    if with_year:
        cols.insert(0, F.year(c).alias("year"))
    return cols
