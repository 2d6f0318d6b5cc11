"""Reports on what the streaming refresh did with a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import is_missing
from starmart.operators import quality, star
from starmart.schemas import DEDUP_KEY, EVENT_COLUMNS, MONEY, MONEY_SUM
from starmart.sources.tables import RawSources
from starmart.streaming.refresh import REJECTS, StarRefresh

REJECT_REASONS = ("unknown_user", "unknown_item", "unknown_both")


def rejects_by_delivery(refresh: StarRefresh, feed: DataFrame) -> DataFrame:
    """Rejected rows by delivery and reason, with zeros for clean deliveries of ``feed``.

    Columns: batch_no, reason, rejected_rows.
    """
    found = refresh.appended(REJECTS).groupBy("batch_no", "reason").agg(F.count(F.lit(1)).alias("n"))
    reasons = F.explode(F.array(*map(F.lit, REJECT_REASONS))).alias("reason")
    every = feed.select("batch_no").distinct().select("batch_no", reasons)
    return every.join(found, ["batch_no", "reason"], "left").select("batch_no", "reason", F.coalesce("n", F.lit(0)).cast("long").alias("rejected_rows"))


def sales_by_insert_day(refresh: StarRefresh) -> DataFrame:
    """Appended facts by the day they were inserted and the day they happened.

    The stream must stamp its facts with the insertion day (``inserted_at``).
    Columns: insert_day, sale_day, units, revenue.
    """
    days = [F.col("date_id").cast("date").alias("insert_day"), F.col("sold_at").cast("date").alias("sale_day")]
    return refresh.appended_facts().groupBy(*days).agg(F.count(F.lit(1)).alias("units"), F.sum("price_in_usd").cast(MONEY_SUM).alias("revenue"))


def differences_from_rebuild(refresh: StarRefresh, sources: RawSources, feed: DataFrame) -> DataFrame:
    """Feed rows that gave a fact only in the stream, or only in a batch build over first load and feed.

    The build cleans the feed after the first load, in feed_seq order. Of the
    events only purchases are rebuilt, since repeats share their type. A fact
    that only the stream has lacks a country ('missing_country') or repeats an
    earlier event ('repeat'); one that only the build has names a user or item
    in another spelling ('unknown_id'). Reads the streamed tables only.
    Columns: feed_seq, found_in, reason, revenue_difference.
    """
    streamed = refresh.appended_facts().select("feed_seq", F.col("price_in_usd").alias("streamed"), is_missing("event_country").alias("no_country"))
    order = F.struct(F.lit(0).alias("delivery"), F.col("load_seq").alias("seq"))
    loaded = sources.events.select(order.alias("event_id"), *EVENT_COLUMNS)
    fed = feed.select(F.struct(F.lit(1).alias("delivery"), F.col("feed_seq").alias("seq")).alias("event_id"), *EVENT_COLUMNS)
    purchases = quality.drop_missing(loaded.unionByName(fed).where(star.is_purchase()))
    first = quality.dedup_keep_first(purchases, DEDUP_KEY, "event_id").where("event_id.delivery = 1")
    facts = star.fact_rows(star.typed_purchases(first), star.build_dim_item(sources.items)[0], star.user_values(sources.users))
    rebuilt = facts.select(F.col("event_id.seq").alias("feed_seq"), F.col("price_in_usd").alias("rebuilt"))
    apart = streamed.join(rebuilt, "feed_seq", "full").where(F.col("streamed").isNull() | F.col("rebuilt").isNull())
    in_stream = F.col("streamed").isNotNull()
    reason = F.when(~in_stream, "unknown_id").when(F.col("no_country"), "missing_country").otherwise("repeat")
    return apart.select(
        "feed_seq", F.when(in_stream, "stream").otherwise("rebuild").alias("found_in"), reason.alias("reason"), F.coalesce("streamed", -F.col("rebuilt")).cast(MONEY).alias("revenue_difference")
    )
