"""Exact quantiles from running counts over value ranges.

``percentile`` keeps every distinct value of a group in one task. Here the
values are counted where they lie; a group's ranks are found among the counts
of its value ranges, and only then among the values of the ranges that hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A range spans 2 ** RANGE_BITS units of the last decimal place, so it has at most so many distinct values.
RANGE_BITS = 16


def running_counts(df: DataFrame, group: str, value: str) -> DataFrame:
    """Each distinct value of a group with the number of rows below it.

    ``value`` is an integer or decimal column that fits in 64 bits once its
    decimal point is dropped. Null values are ignored; a null group is a group.
    Columns: g (group), v (value without its decimal point), n (rows with it),
    below (rows of the group with a smaller value), total (rows of the group).
    """
    number = (F.col(value) * _unit(df, value)).cast("long")
    valued = df.where(F.col(value).isNotNull()).select(F.col(group).alias("g"), number.alias("v"))
    counts = valued.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n")).withColumn("r", F.shiftright("v", RANGE_BITS))
    in_group = Window.partitionBy("g")
    ranges = counts.groupBy("g", "r").agg(F.sum("n").alias("rows")).select(
        F.col("g").alias("rg"),
        F.col("r").alias("rr"),
        (F.sum("rows").over(in_group.orderBy("r")) - F.col("rows")).alias("before"),
        F.sum("rows").over(in_group).alias("total"),
    )
    within = F.sum("n").over(Window.partitionBy("g", "r").orderBy("v")) - F.col("n")
    placed = counts.withColumn("within", within).join(ranges, F.col("g").eqNullSafe(F.col("rg")) & (F.col("r") == F.col("rr")))
    return placed.select("g", "v", "n", (F.col("before") + F.col("within")).alias("below"), "total")


def _unit(df: DataFrame, value: str) -> int:
    return 10 ** getattr(df.schema[value].dataType, "scale", 0)


def exact_quantiles(df: DataFrame, group: str, value: str, fractions: list[float]) -> DataFrame:
    """Quantiles of a column per group, interpolated linearly between neighbouring ranks.

    Takes the columns that ``running_counts`` takes. Groups without a value are
    left out. Columns: the group, quantiles (array of double, in the order of
    ``fractions``).
    """
    asked = F.posexplode(F.array(*[F.lit(float(p)) for p in fractions])).alias("k", "p")
    values = running_counts(df, group, value).select("*", asked).withColumn("at", F.col("p") * (F.col("total") - 1))

    def holds(rank: Column) -> Column:
        return (F.col("below") <= rank) & (rank < F.col("below") + F.col("n"))

    unit = _unit(df, value)
    ends = values.where(holds(F.floor("at")) | holds(F.ceil("at"))).groupBy("g", "k").agg(
        (F.min("v") / unit).alias("low"), (F.max("v") / unit).alias("high"), F.first(F.col("at") - F.floor("at")).alias("part")
    )
    # Equal ends are returned as they are, free of rounding.
    between = F.when(F.col("low") == F.col("high"), F.col("low")).otherwise((1 - F.col("part")) * F.col("low") + F.col("part") * F.col("high"))
    listed = F.array_sort(F.collect_list(F.struct("k", between.alias("q"))))
    return ends.groupBy("g").agg(listed.alias("qs")).select(F.col("g").alias(group), F.col("qs.q").alias("quantiles"))
