"""The row before or after each row in a global order, found without one global sort.

A window over one busy key, or over a whole table, runs in a single task. Here
the rows lie in ranges of the order; only the edge row of each range travels to
its neighbour range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = "__range"


def in_ranges(df: DataFrame, order: list[str]) -> DataFrame:
    """Deal ``df`` into ranges of ``order`` and number them in a column that grows with the order.

    Ranges differ between runs: store the result before using it twice.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(ranges, *order).withColumn(RANGE, F.spark_partition_id())


def with_neighbour(ranged: DataFrame, name: str, order: list[str], values: list[str], ahead: bool = False) -> DataFrame:
    """Add ``name``: a struct of the previous (or, ``ahead``, next) row's ``order`` and ``values``.

    ``ranged`` comes from ``in_ranges`` over the same ``order``, which must be
    unique and without nulls; filtering it in between is fine. The first (or
    last) row gets null.
    """
    row = F.struct(*order, *values)
    edge = (F.min if ahead else F.max)(row)
    beside = F.lead if ahead else F.lag
    # One row per range, so it is small and broadcast.
    edges = ranged.groupBy(RANGE).agg(edge.alias("__own"))
    edges = edges.select(RANGE, beside("__own").over(Window.orderBy(RANGE)).alias("__edge"))
    within = beside(row).over(Window.partitionBy(RANGE).orderBy(*order))
    return ranged.withColumn("__within", within).join(F.broadcast(edges), RANGE).withColumn(name, F.coalesce("__within", "__edge")).drop("__within", "__edge")


def differs(a: Column, b: Column) -> Column:
    """Not equal, nulls being equal."""
    return ~a.eqNullSafe(b)
