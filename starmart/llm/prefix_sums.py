"""Running sums over all rows in an order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.storage import stored


def with_sum_before(df: DataFrame, name: str, value: str, order: list[Column], group: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the group that come earlier in ``order``.

    Rows are dealt to tasks by ranges of (group, order), so a group of any
    size spreads over many tasks. Each range is summed on its own; what the
    ranges before it hold comes from a table with one row per range and
    group. ``value`` is a long without nulls and ``group`` holds no nulls.
    The ordered rows are stored: keep ``df`` narrow. Only rows equal in all of
    ``order`` may swap places between runs.
    """
    own = [F.col(group)] if group else []
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(df.repartitionByRange(ranges, *own, *order).withColumn("__range", F.spark_partition_id()), "ranges")
    keys = [*([group] if group else []), "__range"]
    sums = ranged.groupBy(*keys).agg(F.sum(value).alias("__sum"))
    earlier = Window.partitionBy(*own).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(*keys, F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("__within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return summed.join(starts, keys).select(*df.columns, (F.col("__start") + F.col("__within")).cast("long").alias(name))
