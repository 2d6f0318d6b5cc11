"""Data-quality reports over the raw sources and the built star.

Every check returns its violations as rows and never raises, so a build can
report problems and carry on with the rows that pass.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import integer_id, text_length
from starmart.operators.constraints import foreign_key_violations, primary_key_violations

NAME_WIDTH = 100
PLACE_WIDTH = 50


def key_violations(items: DataFrame, users: DataFrame) -> DataFrame:
    """Null or repeated ids of the catalog and user list, as text and as integers."""
    parts = [
        primary_key_violations(items, "item_id", "items_text"),
        primary_key_violations(users, "user_id", "users_text"),
        primary_key_violations(
            items.where(integer_id("item_id").isNotNull()), integer_id("item_id"), "items_integer"
        ),
        primary_key_violations(
            users.where(integer_id("user_id").isNotNull()), integer_id("user_id"), "users_integer"
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def reference_violations(
    events: DataFrame,
    items: DataFrame,
    users: DataFrame,
    fact: DataFrame,
    dim_users: DataFrame,
    dim_item: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Child values with no parent over the five warehouse relations."""
    parts = [
        foreign_key_violations(events, "user_id", users, "user_id", "site_events.user_id"),
        foreign_key_violations(events, "item_id", items, "item_id", "site_events.item_id"),
        foreign_key_violations(fact, "user_id", dim_users, "user_id", "factsales.user_id"),
        foreign_key_violations(fact, "item_id", dim_item, "item_id", "factsales.item_id"),
        foreign_key_violations(fact, "date_id", dim_date, "date_id", "factsales.date_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _violations(df: DataFrame, table: str, row_ref: str, rules: list[tuple[str, str, Column]]) -> DataFrame:
    """Each row's broken rules (column, reason, condition), found in one scan."""
    broken = [F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(reason).alias("reason"))) for column, reason, cond in rules]
    return df.select(
        F.lit(table).alias("table_name"),
        F.col(row_ref).cast(T.StringType()).alias("row_ref"),
        F.inline(F.array_compact(F.array(*broken))),
    )


def schema_violations(items: DataFrame, users: DataFrame, cleaned_purchases: DataFrame) -> DataFrame:
    """Values that fail the typed warehouse schema, one row per row and column.

    Ids must be integers, item names at most 100 characters, event country
    and device at most 50, and a purchase's ids and an item's price present.
    """

    def not_integer(c: str) -> tuple[str, str, Column]:
        return c, "not_integer", F.col(c).isNotNull() & integer_id(c).isNull()

    def too_long(c: str, width: int) -> tuple[str, str, Column]:
        return c, "too_long", text_length(c) > width

    def absent(c: str) -> tuple[str, str, Column]:
        return c, "null", F.col(c).isNull()

    item_rules = [not_integer("item_id"), too_long("name", NAME_WIDTH), absent("price_in_usd")]
    event_rules = [
        *map(not_integer, ("user_id", "item_id", "ga_session_id")),
        *(too_long(c, PLACE_WIDTH) for c in ("country", "device")),
        *map(absent, ("user_id", "item_id")),
    ]
    parts = [
        _violations(items, "catalog_items", "item_id", item_rules),
        _violations(users, "site_users", "user_id", [not_integer("user_id")]),
        _violations(cleaned_purchases, "events", "event_id", event_rules),
    ]
    return reduce(DataFrame.unionByName, parts)


def quality_audit(
    profile: DataFrame,
    dup_item_rows: DataFrame,
    dup_user_rows: DataFrame,
    dup_item_keys: DataFrame,
    dup_user_keys: DataFrame,
    dup_events: DataFrame,
    orphans: DataFrame,
    schema: DataFrame,
    relations: list[str],
    schema_tables: list[str],
) -> DataFrame:
    """One (check_name, subject, violations) row per check, zeros included.

    Each input report is reduced to one small aggregate; subjects with no
    violation are filled with zero from the fixed list of subjects.
    """
    long = T.LongType()
    missing = profile.select(
        F.lit("missing").alias("check_name"),
        F.concat_ws(".", "table_name", "column_name").alias("subject"),
        F.col("missing_count").cast(long).alias("violations"),
    )

    def total(df, check, subject, expr):
        return df.agg(F.coalesce(expr, F.lit(0)).cast(long).alias("violations")).select(
            F.lit(check).alias("check_name"), F.lit(subject).alias("subject"), "violations"
        )

    extra = F.sum(F.col("duplicate_count") - 1)
    counted = [
        total(dup_item_rows, "duplicate_rows", "items", extra),
        total(dup_user_rows, "duplicate_rows", "users", extra),
        total(dup_item_keys, "duplicate_keys", "items", F.count(F.lit(1))),
        total(dup_user_keys, "duplicate_keys", "users", F.count(F.lit(1))),
        total(dup_events, "duplicate_events", "events", F.count(F.lit(1))),
    ]
    spark = profile.sparkSession
    grouped_orphans = orphans.groupBy(F.col("relation").alias("subject")).agg(
        F.sum("orphan_rows").cast(long).alias("__v")
    )
    orphan_subjects = spark.createDataFrame([(r,) for r in relations], "subject string")
    orphan_rows = orphan_subjects.join(grouped_orphans, "subject", "left").select(
        F.lit("orphans").alias("check_name"), "subject", F.coalesce("__v", F.lit(0)).cast(long).alias("violations")
    )
    grouped_schema = schema.groupBy(F.col("table_name").alias("subject")).agg(
        F.count(F.lit(1)).cast(long).alias("__v")
    )
    schema_subjects = spark.createDataFrame([(t,) for t in schema_tables], "subject string")
    schema_rows = schema_subjects.join(grouped_schema, "subject", "left").select(
        F.lit("schema").alias("check_name"), "subject", F.coalesce("__v", F.lit(0)).cast(long).alias("violations")
    )
    return reduce(DataFrame.unionByName, [missing, *counted, orphan_rows, schema_rows])
