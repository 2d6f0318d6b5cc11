"""Combining a table with a single-row result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ONE = "__one_row_key"


def attach_one_row(df: DataFrame, single_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row of ``df``.

    An equi-join on a constant key with the one-row side broadcast: the
    broadcast is bounded by construction (a global aggregate yields one row).
    """
    return (
        df.withColumn(_ONE, F.lit(1))
        .join(F.broadcast(single_row.withColumn(_ONE, F.lit(1))), _ONE)
        .drop(_ONE)
    )
