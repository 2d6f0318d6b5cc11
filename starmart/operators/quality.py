"""Profiling and cleaning: missing values, duplicates, quarantine and dedup."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import is_missing, percent_half_up
from starmart.operators.constraints import BUCKET_COLUMN, order_buckets
from starmart.schemas import DEDUP_KEY, EVENT_COLUMNS


def missing_counts(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Count missing values of every listed column, zeros included.

    ``tables`` maps a table name to (DataFrame, columns). Text values are
    missing when null or blank after trimming spaces; other values when null.
    One aggregate per table (a single scan, partial counts per task), then the
    one-row result is unpivoted. Columns: table_name, column_name, missing_count.
    """
    parts = []
    for table_name, (df, columns) in tables.items():
        types = dict((f.name, f.dataType) for f in df.schema.fields)
        aggs = [
            F.count_if(is_missing(c, isinstance(types[c], T.StringType))).alias(c)
            for c in columns
        ]
        counts = df.agg(*aggs)
        stacked = counts.unpivot([], columns, "column_name", "missing_count")
        parts.append(
            stacked.select(
                F.lit(table_name).alias("table_name"),
                "column_name",
                F.col("missing_count").cast(T.LongType()).alias("missing_count"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def missing_report(profile: DataFrame) -> DataFrame:
    """Profile rows with at least one missing value."""
    return profile.where(F.col("missing_count") > 0)


def quarantine_missing(df: DataFrame, column: str = "country") -> DataFrame:
    """Rows whose ``column`` is missing, repeated rows included, unchanged."""
    return df.where(is_missing(column))


def drop_missing(df: DataFrame, column: str = "country") -> DataFrame:
    """Rows whose ``column`` is present: the exact complement of the quarantine."""
    return df.where(~is_missing(column))


def duplicate_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (default all) that occur more than once.

    Nulls group together and text compares exactly. Partial aggregation runs
    before the shuffle, so a heavily repeated row costs one row per task.
    """
    columns = columns or df.columns
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .where(F.col("duplicate_count") > 1)
    )


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    return duplicate_rows(df.select(*keys), keys)


def duplicate_events(events: DataFrame) -> DataFrame:
    """Groups of events equal in all seven raw columns, with their sizes."""
    return duplicate_rows(events, EVENT_COLUMNS)


def dedup_keep_first(
    numbered: DataFrame,
    keys: list[str] = DEDUP_KEY,
    order_by: str = "event_id",
    key_exprs: dict | None = None,
) -> DataFrame:
    """Keep, per key, only the row with the lowest ``order_by``.

    Nulls in the key equal each other. Written as ``row_number() == 1`` over
    the key, which Catalyst turns into a per-task group limit before the
    shuffle: every task forwards at most one row per key, so a key holding a
    large share of the rows never gathers in one task. ``key_exprs``
    optionally maps a key column to the expression to compare on (for example
    a collated comparison); the survivor keeps its own original values.
    """
    key_exprs = key_exprs or {}
    parts = [key_exprs.get(k, F.col(k)) for k in keys]
    first = Window.partitionBy(*parts).orderBy(F.col(order_by))
    return (
        numbered.withColumn("__rn", F.row_number().over(first))
        .where(F.col("__rn") == 1)
        .drop("__rn")
    )


def removed_by_dedup(
    numbered: DataFrame,
    keys: list[str] = DEDUP_KEY,
    order_by: str = "event_id",
) -> DataFrame:
    """Every row that ``dedup_keep_first`` drops, beside the row that replaced it.

    Per key, the survivor (lowest ``order_by``) is found by aggregation, then
    joined back on the key with null-safe equality. Columns: event_id,
    load_seq, kept_event_id, same_country.
    """
    survivors = numbered.groupBy(*keys).agg(
        F.min(F.struct(F.col(order_by), F.col("country"))).alias("__s")
    )
    survivors = survivors.select(
        *[F.col(k).alias(f"__k_{k}") for k in keys],
        F.col(f"__s.{order_by}").alias("kept_event_id"),
        F.col("__s.country").alias("kept_country"),
    )
    cond = [numbered[k].eqNullSafe(survivors[f"__k_{k}"]) for k in keys]
    joined = numbered.join(survivors, cond, "inner").where(
        F.col(order_by) != F.col("kept_event_id")
    )
    return joined.select(
        F.col(order_by).alias("event_id"),
        "load_seq",
        "kept_event_id",
        F.col("country"),
        "kept_country",
        F.coalesce(F.col("country") == F.col("kept_country"), F.lit(False)).alias("same_country"),
    )


def users_without_events(dim_users: DataFrame, cleaned_user_ids: DataFrame) -> DataFrame:
    """One row: users_without_events, total_users, proportion_without_events.

    ``cleaned_user_ids`` holds one integer ``user_id`` column of cleaned events.
    Event users are reduced to distinct ids before the left join.
    """
    active = cleaned_user_ids.select("user_id").distinct().withColumn("__active", F.lit(True))
    joined = dim_users.select("user_id").join(active, "user_id", "left")
    counts = joined.agg(
        F.count_if(F.col("__active").isNull()).alias("users_without_events"),
        F.count(F.lit(1)).alias("total_users"),
    )
    return counts.select(
        F.col("users_without_events").cast(T.LongType()),
        F.col("total_users").cast(T.LongType()),
        percent_half_up("users_without_events", "total_users").alias("proportion_without_events"),
    )


def inactive_users(dim_users: DataFrame, cleaned_user_ids: DataFrame) -> DataFrame:
    """Dimension users with no cleaned event: user_id, ltv, date.

    Event users are reduced to distinct ids first: Spark can't split the right
    side of an anti-join, and one user may own many events.
    """
    active = cleaned_user_ids.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return dim_users.join(active, "user_id", "left_anti").select("user_id", "ltv", "date")


def row_counts(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per stage with its row count: columns stage, row_count."""
    parts = [
        df.agg(F.count(F.lit(1)).cast(T.LongType()).alias("row_count")).select(
            F.lit(stage).alias("stage"), "row_count"
        )
        for stage, df in stages.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def content_checksum(df: DataFrame) -> DataFrame:
    """One row that two tables share when they hold the same rows equally often, in any order.

    Sums two independent 64-bit hashes of every row, so no row is moved; other
    content gives the same sums about once in 2^128 cases. Columns: row_count,
    sum_1, sum_2.
    """
    texts = [F.col(f"`{c}`").cast(T.StringType()) for c in df.columns]
    # Lengths keep neighbouring values apart, and a null apart from empty text.
    row = F.concat(*[F.coalesce(F.concat(F.length(t), F.lit(":"), t), F.lit("-")) for t in texts])
    sums = [F.sum(F.xxhash64(F.lit(k), row).cast("decimal(20,0)")).alias(f"sum_{k}") for k in (1, 2)]
    return df.agg(F.count(F.lit(1)).alias("row_count"), *sums)


def late_arrivals(
    events: DataFrame,
    min_hours: float = 1.0,
    order_by: str = "load_seq",
    rows_per_bucket: int | None = None,
) -> DataFrame:
    """Events that arrived after an event dated at least ``min_hours`` later.

    For each row, ``newest_before`` is the latest date among rows earlier in
    load order. That running maximum is computed per load-order bucket with a
    window inside the bucket, plus the maximum carried over from all earlier
    buckets, taken from a small per-bucket table that is broadcast back (its
    size is bounded by the bucket count). Null dates are never late and never
    count as newest. Columns: load_seq, date, newest_before, hours_late.
    """
    kw = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    base = events.select(order_by, "date")
    bucketed = order_buckets(base, order_by, **kw)
    earlier = Window.orderBy(BUCKET_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        bucketed.groupBy(BUCKET_COLUMN)
        .agg(F.max("date").alias("__bucket_max"))
        .select(BUCKET_COLUMN, F.max("__bucket_max").over(earlier).alias("__carried"))
    )
    within = Window.partitionBy(BUCKET_COLUMN).orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    newest = F.greatest(F.col("__carried"), F.max("date").over(within))
    rows = bucketed.join(F.broadcast(carried), BUCKET_COLUMN).select(
        order_by, "date", newest.alias("newest_before")
    )
    lag_seconds = F.expr("timestampdiff(SECOND, date, newest_before)")
    return rows.where(lag_seconds >= F.lit(int(min_hours * 3600))).select(
        order_by, "date", "newest_before", (lag_seconds / F.lit(3600.0)).alias("hours_late")
    )
