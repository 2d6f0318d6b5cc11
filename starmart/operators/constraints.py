"""Key and reference checks, and dense surrogate keys.

Parquet tables enforce no primary or foreign key, so each constraint is an
operator that returns its violations; an empty result means the rule holds.
"""

from __future__ import annotations

import itertools
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_BUCKET = "__sk_bucket"
# Name of the load-order bucket column added by ``order_buckets``.
BUCKET_COLUMN = _BUCKET
_OFFSET = "__sk_offset"
_ORDER = "__sk_order"

# A task sorts one bucket of whole rows; wide ones take some 500 bytes each there.
DEFAULT_ROWS_PER_BUCKET = 500_000
# Smallest bucket worth its own task when spreading small inputs over cores.
MIN_ROWS_PER_BUCKET = 20_000
# Value ranges counted for each bucket, before small neighbours are merged.
RANGES_PER_BUCKET = 8


def primary_key_violations(df: DataFrame, key: str | Column, check_name: str) -> DataFrame:
    """Key values that are null or held by more than one row.

    Columns: check_name, key_value (as text), occurrences.
    """
    k = F.col(key) if isinstance(key, str) else key
    return (
        df.select(k.cast(T.StringType()).alias("key_value"))
        .groupBy("key_value")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
        .select(F.lit(check_name).alias("check_name"), "key_value", "occurrences")
    )


def foreign_key_violations(
    child: DataFrame,
    child_key: str | Column,
    parent: DataFrame,
    parent_key: str | Column,
    relation: str,
) -> DataFrame:
    """Non-null child values with no parent row, and how many child rows hold each.

    Child and parent values are counted together: a value without a parent has
    child rows only. Tasks exchange one row per distinct value and hold one hash
    table, where a join would sort both sides. A null child value passes.
    Columns: relation, key_value (as text), orphan_rows.
    """
    ck = F.col(child_key) if isinstance(child_key, str) else child_key
    pk = F.col(parent_key) if isinstance(parent_key, str) else parent_key
    children = child.select(ck.alias("__fk"), F.lit(1).alias("__child"))
    parents = parent.select(pk.alias("__fk"), F.lit(None).cast(T.IntegerType()).alias("__child"))
    counted = (
        children.union(parents)
        .where(F.col("__fk").isNotNull())
        .groupBy("__fk")
        .agg(F.count("__child").alias("orphan_rows"), F.count(F.lit(1)).alias("__rows"))
    )
    return counted.where(F.col("orphan_rows") == F.col("__rows")).select(
        F.lit(relation).alias("relation"),
        _as_key_text(F.col("__fk")).alias("key_value"),
        "orphan_rows",
    )


def _as_key_text(c: Column) -> Column:
    """Key as text: integers in decimal, timestamps as 'YYYY-MM-DD HH:MM:SS'."""
    return c.cast(T.StringType())


def _value_ranges(df: DataFrame, order_by: str, rows_per_bucket: int) -> list[tuple[float, int]]:
    """Consecutive value ranges of ``order_by`` as (lower bound, rows), each with about ``rows_per_bucket`` rows at most.

    Ranges of equal width are counted first. One that is too full is cut again
    between its own smallest and largest value, until it is small enough or
    holds a single value; then small neighbours are merged. Tasks exchange only
    counts, and the bounds stay in proportion to the number of ranges.
    """
    order = F.col(order_by).cast(T.DoubleType())
    total, low, high = df.agg(F.count(F.lit(1)), F.min(order), F.max(order)).first()
    cores = df.sparkSession.sparkContext.defaultParallelism
    wanted = max(1, math.ceil(total / rows_per_bucket), min(2 * cores, total // MIN_ROWS_PER_BUCKET))
    if wanted == 1:
        return [(-math.inf, total)]
    most = math.ceil(total / wanted)

    def steps(a: float, b: float, rows: int) -> set[float]:
        n = RANGES_PER_BUCKET * math.ceil(rows / most)
        return {a + (b / n - a / n) * i for i in range(n + 1)}

    bounds, finer = [-math.inf], steps(low, high, total)
    while finer:
        bounds = sorted({*bounds, *finer})
        per_range = _in_value_ranges(df.select(order_by), order_by, bounds).groupBy(_BUCKET)
        found = {int(r[0]): r[1:] for r in per_range.agg(F.count(F.lit(1)), F.min(order), F.max(order)).collect()}
        full = [(a, b, n) for n, a, b in found.values() if n > most and a < b]
        finer = {x for a, b, n in full for x in steps(a, b, n)} - set(bounds)
    merged: list[tuple[float, int]] = []
    for k, bound in enumerate(bounds):
        rows = found[k][0] if k in found else 0
        if merged and merged[-1][1] + rows <= most:
            merged[-1] = (merged[-1][0], merged[-1][1] + rows)
        else:
            merged.append((bound, rows))
    return merged


def _in_value_ranges(df: DataFrame, order_by: str, bounds: list[float]) -> DataFrame:
    """Add the number of the value range that each row lies in."""
    if len(bounds) == 1:
        return df.withColumn(_BUCKET, F.lit(0))
    bucketizer = Bucketizer(splits=[*bounds, math.inf], inputCol=_ORDER, outputCol=_BUCKET)
    placed = bucketizer.transform(df.withColumn(_ORDER, F.col(order_by).cast(T.DoubleType()))).drop(_ORDER)
    return placed.withColumn(_BUCKET, F.col(_BUCKET).cast(T.IntegerType()))


def order_buckets(df: DataFrame, order_by: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Add a bucket number that grows with ``order_by`` (numeric, never null).

    Every row of bucket b precedes every row of bucket b + 1 in the order, so
    an ordered computation can run per bucket and be stitched together from
    a small per-bucket table. Small jobs count the rows of value ranges first.
    """
    return _in_value_ranges(df, order_by, [bound for bound, _ in _value_ranges(df, order_by, rows_per_bucket)])


def add_surrogate_key(
    df: DataFrame,
    name: str,
    order_by: str,
    start: int = 1,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    dense_order: bool = False,
) -> DataFrame:
    """Number rows start, start+1, ... without gaps in ascending ``order_by``.

    ``order_by`` must be a numeric column with unique values. The work is
    spread over value-range buckets: each bucket is numbered by a window sorted
    within the bucket, and offsets come from a running sum over the small
    per-bucket count table, broadcast back (its size is bounded by the number
    of buckets). A global ``row_number()`` would run in a single task.

    With ``dense_order`` the values are known to be near-dense integers (such
    as ids 1..N), so fixed-width ranges of ``rows_per_bucket`` values bound
    every bucket and nothing is counted beforehand. Otherwise small jobs count
    the rows of value ranges when this is called, and those counts are the
    offsets too; each range then has a task of its own, so a task's memory
    doesn't grow with the table.
    """
    order = F.col(order_by)
    if dense_order:
        bucketed = df.withColumn(_BUCKET, F.floor(order / F.lit(rows_per_bucket)))
        counts = bucketed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("__sk_n"))
        running = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
        offsets = counts.select(
            _BUCKET, F.coalesce(F.sum("__sk_n").over(running), F.lit(0)).alias(_OFFSET)
        )
    else:
        ranges = _value_ranges(df, order_by, rows_per_bucket)
        placed = _in_value_ranges(df, order_by, [bound for bound, _ in ranges])
        bucketed = placed.repartitionById(len(ranges), F.col(_BUCKET))
        before = itertools.accumulate((rows for _, rows in ranges), initial=0)
        offsets = df.sparkSession.createDataFrame(
            list(zip(range(len(ranges)), before)), f"{_BUCKET} int, {_OFFSET} long"
        )
    within = Window.partitionBy(_BUCKET).orderBy(order)
    return (
        bucketed.join(F.broadcast(offsets), _BUCKET)
        .withColumn(
            name,
            (F.col(_OFFSET) + F.row_number().over(within) + F.lit(start - 1)).cast(T.LongType()),
        )
        .drop(_BUCKET, _OFFSET)
    )
