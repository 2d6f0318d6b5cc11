"""Ready-to-run jobs over a folder of raw source tables.

Each function takes a ``SparkSession`` and a folder holding
``site_events.parquet``, ``catalog_items.parquet`` and ``site_users.parquet``
(and ``event_feed.parquet`` for the streaming jobs), runs one stage or report
of the warehouse, and returns its result as a DataFrame. Jobs that the
warehouse stores write their tables to the session's shared storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators import analytics, customers, quality
from starmart.operators.combine import attach_one_row
from starmart.plans.build import CUSTOMER_VIEW, LTV_VIEW, PRODUCT_VIEW, StarBuild
from starmart.schemas import ITEM_COLUMNS, MONEY_SUM, USER_COLUMNS
from starmart.sources.tables import RawSources
from starmart.sources.warehouse import Warehouse


def open_build(spark: SparkSession, source_dir: str, store: bool = True, collated: bool = False) -> StarBuild:
    """A build over the raw sources in ``source_dir``, storing into the warehouse."""
    sources = RawSources.from_dir(spark, source_dir)
    return StarBuild(sources, Warehouse(spark) if store else None, collated=collated)


# ---- cleaning ---------------------------------------------------------------

def events_missing_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine: raw events with a missing country, stored as their own table."""
    return open_build(spark, source_dir).write_quarantine()


def events_with_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw events that keep a country: the complement of the quarantine."""
    return open_build(spark, source_dir, store=False).kept


def event_surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense event_id 1..N in load order for events that keep a country."""
    return open_build(spark, source_dir, store=False).numbered.select("load_seq", "event_id")


def dedup_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned events: quarantine, number, and keep the first of each repeat."""
    b = open_build(spark, source_dir)
    b.write_quarantine()
    return b.cleaned


def dedup_removed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every event the dedup removed, with the event that survived in its place."""
    return open_build(spark, source_dir, store=False).removed_by_dedup.select(
        "event_id", "load_seq", "kept_event_id", "same_country"
    )


def country_conflict_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Removed events whose country differs from the survivor's."""
    return (
        open_build(spark, source_dir, store=False)
        .removed_by_dedup.where(~F.col("same_country"))
        .select("event_id", "kept_event_id", "country", "kept_country")
    )


def duplicate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of kept events equal in all seven raw columns, before dedup."""
    return quality.duplicate_events(open_build(spark, source_dir, store=False).kept)


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw events exported at least an hour after a later-dated event."""
    return quality.late_arrivals(RawSources.from_dir(spark, source_dir).events)


def duplicate_item_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalog lines repeated in all columns, with their counts."""
    return quality.duplicate_rows(RawSources.from_dir(spark, source_dir).items, ITEM_COLUMNS)


def duplicate_user_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """User-list lines repeated in all columns, with their counts."""
    return quality.duplicate_rows(RawSources.from_dir(spark, source_dir).users, USER_COLUMNS)


def duplicate_item_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item id texts held by more than one catalog line."""
    return quality.duplicate_keys(RawSources.from_dir(spark, source_dir).items, ["item_id"])


def duplicate_user_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """User id texts held by more than one user-list line."""
    return quality.duplicate_keys(RawSources.from_dir(spark, source_dir).users, ["user_id"])


def missing_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values of all sixteen raw columns, stored as MissingValuesSummary."""
    return open_build(spark, source_dir).write_missing_profile()


def missing_value_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw columns with at least one missing value."""
    return quality.missing_report(open_build(spark, source_dir, store=False).missing_profile())


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts after each cleaning and modelling stage."""
    return open_build(spark, source_dir).stage_counts()


def users_without_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many dimension users have no cleaned event, and their share."""
    b = open_build(spark, source_dir)
    return quality.users_without_events(b.dim_users, b.cleaned_user_ids())


def inactive_user_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension users with no cleaned event."""
    b = open_build(spark, source_dir)
    return quality.inactive_users(b.dim_users, b.cleaned_user_ids())


# ---- star -------------------------------------------------------------------

def latest_event_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user's most recent cleaned event."""
    return open_build(spark, source_dir).latest_event_per_user


def dim_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """User dimension, stored as dim_users."""
    return open_build(spark, source_dir).dim_users


def dim_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item dimension, stored as dim_item."""
    return open_build(spark, source_dir).dim_item


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension, stored as dim_date."""
    return open_build(spark, source_dir).dim_date


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact, stored as factsales."""
    return open_build(spark, source_dir).fact


def fact_sales_collated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact built with case- and accent-insensitive text comparison."""
    return open_build(spark, source_dir, collated=True).fact


def unmatched_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned purchases that did not become facts, with the first reason."""
    return open_build(spark, source_dir).unmatched_purchases


# ---- marts ------------------------------------------------------------------

def customer_purchase_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer mart, published as the view CustomerPurchaseSummary."""
    return open_build(spark, source_dir).publish_marts()[CUSTOMER_VIEW]


def sales_by_item_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product mart, published as the view SalesByItemCategory."""
    return open_build(spark, source_dir).publish_marts()[PRODUCT_VIEW]


def user_ltv_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime-value mart, published as the view UserLTVSummary."""
    return open_build(spark, source_dir).publish_marts()[LTV_VIEW]


def mart_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of the mart facts beside the total of each mart."""
    b = open_build(spark, source_dir)
    rev = MONEY_SUM
    facts = b.mart_facts.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.coalesce(F.sum("price_in_usd"), F.lit(0)).cast(rev).alias("fact_revenue"),
    )

    def total(df, name):
        return df.agg(F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(rev).alias(name))

    parts = [
        facts,
        total(b.customer_mart, "customer_mart_revenue"),
        total(b.product_mart, "product_mart_revenue"),
        total(b.ltv_mart, "ltv_mart_revenue"),
    ]
    joined = reduce(attach_one_row, parts)
    return joined.select(
        "fact_rows", "fact_revenue", "customer_mart_revenue", "product_mart_revenue", "ltv_mart_revenue"
    )


def mart_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the three marts as views and read each back by name."""
    b = open_build(spark, source_dir)
    views = b.publish_marts()
    parts = [
        spark.table(b.warehouse.qualified(name)).agg(
            F.lit(name).alias("mart_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        )
        for name in views
    ]
    # Stored, so that the report stays as it was when a later build takes over the names.
    return b.warehouse.write(reduce(DataFrame.unionByName, parts), "mart_report")


# ---- checks -----------------------------------------------------------------

def pk_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated catalog and user ids, as text and as integers."""
    return open_build(spark, source_dir, store=False).key_violations()


def fk_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """References that point nowhere, raw and in the built star."""
    return open_build(spark, source_dir).reference_violations()


def schema_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that fail the typed warehouse schema."""
    return open_build(spark, source_dir).schema_violations()


def source_quality_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """One report of every data-quality check, stored as a table."""
    b = open_build(spark, source_dir)
    return b.warehouse.write(b.quality_audit(), "source_quality_audit")


# ---- analyses ---------------------------------------------------------------

def revenue_by_country_device(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.revenue_by_country_device(open_build(spark, source_dir).fact)


def purchase_value_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.purchase_value_variance(open_build(spark, source_dir).customer_mart)


def top_device_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_device_by_country(open_build(spark, source_dir).fact)


def sessions_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sessions_per_user(open_build(spark, source_dir).cleaned)


def funnel_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions reaching each shopping-funnel step and the conversion between steps."""
    return analytics.funnel_conversion(open_build(spark, source_dir).cleaned)


def distinct_sessions_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.distinct_sessions_approx(open_build(spark, source_dir).cleaned)


def ltv_revenue_relationship(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.ltv_revenue_relationship(open_build(spark, source_dir).ltv_mart)


def high_ltv_users(spark: SparkSession, source_dir: str) -> DataFrame:
    b = open_build(spark, source_dir)
    return analytics.high_ltv_users(b.fact, b.dim_users)


def high_ltv_users_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    b = open_build(spark, source_dir)
    return analytics.high_ltv_users(b.fact, b.dim_users, approximate=True)


def ltv_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.ltv_by_country(open_build(spark, source_dir).dim_users)


def ltv_by_country_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.ltv_by_country(open_build(spark, source_dir).dim_users, approximate=True)


def category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.category_revenue(open_build(spark, source_dir).product_mart)


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_products_by_category(open_build(spark, source_dir).product_mart)


def best_category_avg_price(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.best_category_avg_price(open_build(spark, source_dir).product_mart)


def sales_trend_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_trend(open_build(spark, source_dir).fact, "day")


def sales_trend_weekly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_trend(open_build(spark, source_dir).fact, "week")


def sales_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_trend(open_build(spark, source_dir).fact, "month")


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_trend(open_build(spark, source_dir).fact, "weekday")


def category_sales_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_trend(open_build(spark, source_dir).fact, "month", by=("category",))


def product_sales_trend_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.sales_trend(open_build(spark, source_dir).fact, "day", by=("item_id",))


def analytics_plan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every analysis over one build, as (analysis, result) rows.

    ``result`` is the analysis row as JSON, so results of different shapes
    share one table; each analysis keeps all of its rows.
    """
    b = open_build(spark, source_dir)
    results = {
        "revenue_by_country_device": analytics.revenue_by_country_device(b.fact),
        "purchase_value_variance": analytics.purchase_value_variance(b.customer_mart),
        "top_device_by_country": analytics.top_device_by_country(b.fact),
        "sessions_per_user": analytics.sessions_per_user(b.cleaned),
        "ltv_revenue_relationship": analytics.ltv_revenue_relationship(b.ltv_mart),
        "high_ltv_users": analytics.high_ltv_users(b.fact, b.dim_users),
        "ltv_by_country": analytics.ltv_by_country(b.dim_users),
        "category_revenue": analytics.category_revenue(b.product_mart),
        "top_products_by_category": analytics.top_products_by_category(b.product_mart),
        "best_category_avg_price": analytics.best_category_avg_price(b.product_mart),
        "sales_trend_daily": analytics.sales_trend(b.fact, "day"),
        "sales_trend_weekly": analytics.sales_trend(b.fact, "week"),
        "sales_trend_monthly": analytics.sales_trend(b.fact, "month"),
        "sales_by_weekday": analytics.sales_trend(b.fact, "weekday"),
        "product_sales_trend_daily": analytics.sales_trend(b.fact, "day", by=("item_id",)),
        "category_sales_trend_monthly": analytics.sales_trend(b.fact, "month", by=("category",)),
        "funnel_conversion": analytics.funnel_conversion(b.cleaned),
    }
    parts = [
        df.select(F.lit(name).alias("analysis"), F.to_json(F.struct(*df.columns)).alias("result"))
        for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def fact_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits with their furthest funnel step and purchases, stored as table fact_sessions."""
    b = open_build(spark, source_dir)
    return b.warehouse.write(customers.sessions(b.cleaned, b.dim_users, b.fact), "fact_sessions")


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers scored on recency, frequency and revenue, to choose whom to target."""
    return customers.rfm_scores(open_build(spark, source_dir).fact)


def abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items left in carts, with their price, for reminders."""
    b = open_build(spark, source_dir)
    return customers.abandoned_carts(b.cleaned, b.dim_users, b.dim_item)


# ---- whole build and storage ------------------------------------------------

def star_schema_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the whole batch build and report each written table's row count.

    Writes the missing-value summary, the quarantine, the cleaned events,
    the three dimensions and the fact, stores the key, reference and schema
    reports beside them, and publishes the marts as views.
    """
    b = open_build(spark, source_dir)
    wh = b.warehouse
    written = {
        "MissingValuesSummary": b.write_missing_profile(),
        "events_with_missing_country": b.write_quarantine(),
        "events": b.cleaned,
        "dim_users": b.dim_users,
        "dim_item": b.dim_item,
        "dim_date": b.dim_date,
        "factsales": b.fact,
    }
    wh.write(b.key_violations(), "pk_violations")
    wh.write(b.reference_violations(), "fk_violations")
    wh.write(b.schema_violations(), "schema_violations")
    wh.write(b.unmatched_purchases, "unmatched_purchases")
    b.publish_marts()
    return quality.row_counts(written).select(F.col("stage").alias("table_name"), "row_count")


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    if [(f.name, f.dataType) for f in a.schema.fields] != [(f.name, f.dataType) for f in b.schema.fields]:
        return False
    return quality.content_checksum(a).first() == quality.content_checksum(b).first()


def table_roundtrip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store each warehouse table by name, read it back and compare.

    The build's tables are computed once, then written by name into a second
    database and read back. ``same_rows`` holds when the rows read back equal
    the written rows as a multiset with the same names and types, a second
    write in replace mode leaves the same content, and a write in append
    mode doubles the row count. ``row_count`` is the count read back after
    the replace.
    """
    b = open_build(spark, source_dir)
    tables = {
        "events": b.cleaned,
        "events_with_missing_country": b.write_quarantine(),
        "MissingValuesSummary": b.write_missing_profile(),
        "dim_users": b.dim_users,
        "dim_item": b.dim_item,
        "dim_date": b.dim_date,
        "factsales": b.fact,
    }
    target = Warehouse(spark, database=b.warehouse.database + "_roundtrip")
    rows = []
    for name, df in tables.items():
        first = _same_rows(df, target.write(df, name, mode="overwrite"))
        replaced = target.write(df, name, mode="overwrite")
        n = replaced.count()
        second = _same_rows(df, replaced)
        appended = target.write(df, name, mode="append").count() == 2 * n
        rows.append((name, n, first and second and appended))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("row_count", T.LongType()),
            T.StructField("same_rows", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def fact_partitioned_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact partitioned by year_month of date_id and read it back.

    The partition column is 'YYYY-MM', or 'none' for facts without a date.
    Returns one row per partition as read back from storage.
    """
    b = open_build(spark, source_dir)
    ym = F.coalesce(F.date_format("date_id", "yyyy-MM"), F.lit("none"))
    by_month = b.fact.withColumn("year_month", ym)
    b.warehouse.write(by_month, "factsales_by_month", partition_by=["year_month"])
    # Writing again replaces the partitions rather than adding to them.
    stored = b.warehouse.write(by_month, "factsales_by_month", partition_by=["year_month"])
    return stored.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("price_in_usd").cast(MONEY_SUM).alias("revenue"),
        F.min("fact_id").alias("min_fact_id"),
        F.max("fact_id").alias("max_fact_id"),
    )
