"""The star schema: user, item and date dimensions and the sales fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import calendar_columns, integer_id
from starmart.operators.constraints import add_surrogate_key

PURCHASE = "purchase"


def _conform(df: DataFrame, id_column: str, value_columns: list[str]):
    """Integer ids with one consistent row each, plus the rows rejected.

    Rows whose id text does not convert are rejected as 'not_integer'. Rows
    equal after conversion collapse (nulls equal); an id whose rows still
    disagree is rejected entirely as 'conflict'. Comparing the per-id minimum
    and maximum row decides both in one aggregate with partial aggregation.
    """
    typed = df.withColumn("__id", integer_id(id_column))
    bad = typed.where(F.col("__id").isNull()).select(
        F.col(id_column).alias("key_value"), F.lit("not_integer").alias("reason")
    )
    row = F.struct(*[F.col(c) for c in value_columns])
    grouped = typed.where(F.col("__id").isNotNull()).groupBy("__id").agg(
        F.min(row).alias("__lo"), F.max(row).alias("__hi")
    )
    same = F.col("__lo").eqNullSafe(F.col("__hi"))
    valid = grouped.where(same).select(
        F.col("__id").alias(id_column), *[F.col(f"__lo.{c}").alias(c) for c in value_columns]
    )
    conflicts = grouped.where(~same).select(
        F.col("__id").cast("string").alias("key_value"), F.lit("conflict").alias("reason")
    )
    return valid, bad.unionByName(conflicts)


def build_dim_item(items: DataFrame):
    """Item dimension and its rejects.

    Returns (dim_item, rejects): dim_item has item_id (integer), name,
    category, brand, price_in_usd, one row per item; variant takes part in the
    consistency check but is dropped. rejects has key_value, reason.
    """
    valid, rejects = _conform(items, "item_id", ["name", "brand", "variant", "category", "price_in_usd"])
    return valid.select("item_id", "name", "category", "brand", "price_in_usd"), rejects


def user_values(users: DataFrame) -> DataFrame:
    """user_id and ltv of every valid user, without looking at events."""
    return _conform(users, "user_id", ["ltv", "date"])[0].select("user_id", "ltv")


def latest_event_per_user(cleaned: DataFrame) -> DataFrame:
    """Most recent cleaned event of any type per integer user id.

    Latest date wins, null dates rank lowest, ties go to the highest event_id.
    Written as ``row_number() == 1`` per user, which Catalyst runs with a
    per-task group limit before the shuffle, so a user owning a large share of
    the events still sends one row per task through the exchange.
    Columns: user_id, event_id, country, device, type, date.
    """
    latest = Window.partitionBy("user_id").orderBy(F.desc_nulls_last("date"), F.desc("event_id"))
    return (
        cleaned.select(
            integer_id("user_id").alias("user_id"), "event_id", "country", "device", "type", "date"
        )
        .where(F.col("user_id").isNotNull())
        .withColumn("__rn", F.row_number().over(latest))
        .where(F.col("__rn") == 1)
        .drop("__rn")
    )


def build_dim_users(users: DataFrame, cleaned: DataFrame):
    """User dimension and its rejects.

    Every valid user with ltv and first-touch date, and the country and
    device of their latest cleaned event (null without events). Returns
    (dim_users, rejects).
    """
    valid, rejects = _conform(users, "user_id", ["ltv", "date"])
    latest = latest_event_per_user(cleaned).select("user_id", "country", "device")
    dim = valid.join(latest, "user_id", "left").select("user_id", "ltv", "date", "country", "device")
    return dim, rejects


def build_dim_date(events: DataFrame, date_column: str = "date") -> DataFrame:
    """One row per distinct non-null event timestamp with calendar attributes."""
    return (
        events.select(F.col(date_column).alias("date_id"))
        .where(F.col("date_id").isNotNull())
        .distinct()
        .select("date_id", *calendar_columns("date_id"))
    )


def is_purchase(type_col: Column | None = None) -> Column:
    """Event type equals 'purchase' (binary comparison, case matters)."""
    return (type_col if type_col is not None else F.col("type")) == F.lit(PURCHASE)


def typed_purchases(events: DataFrame, purchase: Column | None = None) -> DataFrame:
    """Purchase events with integer ids beside the raw values.

    Adds __uid, __iid, __sid (integer user, item and session ids) and
    __ids_ok: both ids convert and the session is null or converts.
    """
    cond = purchase if purchase is not None else is_purchase()
    return (
        events.where(cond)
        .withColumn("__uid", integer_id("user_id"))
        .withColumn("__iid", integer_id("item_id"))
        .withColumn("__sid", integer_id("ga_session_id"))
        .withColumn(
            "__ids_ok",
            F.col("__uid").isNotNull()
            & F.col("__iid").isNotNull()
            & (F.col("ga_session_id").isNull() | F.col("__sid").isNotNull()),
        )
    )


def fact_rows(purchases: DataFrame, dim_item: DataFrame, user_ltv: DataFrame) -> DataFrame:
    """Fact rows, without fact_id, from typed purchases.

    Inner joins to priced catalog items and to dimension users. The purchase
    side is already a small share of events and is filtered before the joins.
    Keeps event_id for numbering.
    """
    items = dim_item.where(F.col("price_in_usd").isNotNull()).select(
        F.col("item_id").alias("__iid"), "price_in_usd", "brand", "category"
    )
    users = user_ltv.select(F.col("user_id").alias("__uid"), "ltv")
    ok = purchases.where(F.col("__ids_ok"))
    return ok.join(items, "__iid").join(users, "__uid").select(
        F.col("event_id"),
        F.col("__uid").alias("user_id"),
        F.col("__iid").alias("item_id"),
        "price_in_usd",
        "brand",
        "category",
        "device",
        "country",
        "ltv",
        F.col("__sid").alias("ga_session_id"),
        F.col("date").alias("date_id"),
        *calendar_columns("date", with_year=False),
    )


FACT_SELECT = [
    "fact_id", "user_id", "item_id", "price_in_usd", "brand", "category", "device",
    "country", "ltv", "ga_session_id", "date_id", "month", "day", "day_of_week",
]


def number_facts(rows: DataFrame, start: int = 1, rows_per_bucket: int | None = None) -> DataFrame:
    """Give fact rows fact_id start.. in ascending event_id order; event_id comes last."""
    kwargs = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    numbered = add_surrogate_key(rows, "fact_id", "event_id", start=start, dense_order=True, **kwargs)
    return numbered.select(*FACT_SELECT, "event_id")


def unmatched_purchases(purchases: DataFrame, dim_item: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Purchases that did not become facts, each with the first reason.

    Reasons, in order: bad_id, no_item, no_user, null_price.
    Columns: event_id, reason.
    """
    items = dim_item.select(
        F.col("item_id").alias("__iid"), F.col("price_in_usd").isNull().alias("__no_price")
    ).withColumn("__has_item", F.lit(True))
    users = dim_users.select(F.col("user_id").alias("__uid")).withColumn("__has_user", F.lit(True))
    joined = purchases.join(items, "__iid", "left").join(users, "__uid", "left")
    reason = (
        F.when(~F.col("__ids_ok"), F.lit("bad_id"))
        .when(F.col("__has_item").isNull(), F.lit("no_item"))
        .when(F.col("__has_user").isNull(), F.lit("no_user"))
        .when(F.col("__no_price"), F.lit("null_price"))
    )
    return joined.select("event_id", reason.alias("reason")).where(F.col("reason").isNotNull())
