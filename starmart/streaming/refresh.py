"""Incremental refresh of the stored star from a feed of inserted events.

The feed is a folder of Parquet files read as a file stream with a declared
schema. Each micro-batch runs in ``foreachBatch``:

1. Accept rows whose non-null user_id and item_id are known ids of the raw
   user list and catalog (exact text); the rest go to ``feed_rejects``.
2. Optionally clean: rows with a missing country go to the quarantine table,
   and rows repeating a stored event (six-column dedup key) are dropped.
3. Append the rows to ``events`` with event ids continuing from the stored
   maximum, in feed_seq order.
4. Append their new timestamps to ``dim_date`` (dates before facts).
5. Append purchases to ``factsales`` as the batch build makes them, with
   fact ids continuing in feed_seq order.
6. Optionally bring dim_users up to date with the country and device of each
   user's latest event.

With ``by_day`` the events are also stored by calendar day.

Exactly-once: every maintained table is partitioned by ``batch_id`` (the
initial build is batch -1) and each micro-batch overwrites only its own
partition, computing the next ids and the anti-joins from earlier batches
only. A replayed batch after a restart therefore rewrites the same rows.
The checkpoint lives inside the warehouse run folder, tied to its tables.
No watermark is used, so late events are kept.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators import quality, star
from starmart.operators.combine import attach_one_row
from starmart.operators.constraints import add_surrogate_key
from starmart.plans.build import StarBuild
from starmart.schemas import DEDUP_KEY, EVENT_COLUMNS, EVENT_FEED
from starmart.sources.warehouse import Warehouse
from starmart.streaming.event_days import EventsByDay

BATCH = "batch_id"
INITIAL_BATCH = -1

EVENTS = "events"
DIM_DATE = "dim_date"
FACTS = "factsales"
QUARANTINE = "events_with_missing_country"
REJECTS = "feed_rejects"
PROGRESS = "stream_progress"
KNOWN_USERS = "known_user_ids"
KNOWN_ITEMS = "known_item_ids"
USERS = "dim_users"
USER_VERSIONS = "dim_users_versions"

# Micro-batches up to this many rows broadcast their own keys into lookups.
BROADCAST_ROWS = 2_000_000


class StarRefresh:
    """Streaming maintenance of events, dim_date and factsales in a warehouse."""

    def __init__(
        self,
        spark: SparkSession,
        warehouse: Warehouse,
        clean: bool = False,
        as_of: datetime.date | None = None,
        fill_dates: bool = True,
        inserted_at: Column | None = None,
        refresh_users: bool = False,
        by_day: bool = False,
    ) -> None:
        """``clean`` quarantines and dedups feed rows before appending.

        ``as_of`` stamps every appended fact's date_id with that day's
        midnight instead of the event time (month, day and weekday still come
        from the event), reproducing an insert-time stamp; the default keeps
        the event time, as the batch build does. ``inserted_at`` does so with
        the day each row was inserted, an expression over the feed's columns,
        so that a replay gives the same days. ``fill_dates=False`` appends
        new dates without their calendar columns. ``refresh_users`` keeps
        dim_users current. ``by_day`` also stores the events by day, and then
        looks for repeats only in the days of a batch.
        """
        self.spark = spark
        self.warehouse = warehouse
        self.clean = clean
        if as_of is not None:
            inserted_at = F.lit(datetime.datetime.combine(as_of, datetime.time()))
        self.inserted_at = inserted_at
        self.fill_dates = fill_dates
        self.refresh_users = refresh_users
        self.by_day = EventsByDay(warehouse) if by_day else None

    # ---- setup ----------------------------------------------------------

    @classmethod
    def initialize(cls, build: StarBuild, clean: bool = False, **options) -> "StarRefresh":
        """Take over the build's stored star as batch -1 of the maintained tables.

        The build stores events, the quarantine, dim_date and factsales
        partitioned by batch, so nothing is copied: this only makes sure they
        exist, stores the known raw user and item ids used to accept feed rows
        and the id counters, and publishes the marts as views over the fact.
        """
        wh = build.warehouse
        if wh is None:
            raise ValueError("the streaming refresh needs a warehouse")
        if build.collated:
            raise ValueError("the streaming refresh maintains the binary-compared build")
        spark = wh.spark
        build.write_quarantine()
        cleaned, fact = build.cleaned, build.fact
        # The batches read these dimensions; a stage is stored on first access.
        _ = (build.dim_date, build.dim_item, build.dim_users)
        build.publish_marts()
        rejects = spark.createDataFrame([], EVENT_FEED).withColumn("reason", F.lit(None).cast(T.StringType()))
        wh.create_partitioned(rejects.withColumn(BATCH, F.lit(INITIAL_BATCH)), REJECTS, BATCH)
        progress = attach_one_row(
            cleaned.agg(F.max("event_id").alias("e")), fact.agg(F.max("fact_id").alias("f"))
        ).select(
            F.coalesce("e", F.lit(0)).cast(T.LongType()).alias("max_event_id"),
            F.coalesce("f", F.lit(0)).cast(T.LongType()).alias("max_fact_id"),
            F.lit(INITIAL_BATCH).alias(BATCH),
        )
        wh.create_partitioned(progress, PROGRESS, BATCH)
        wh.write(build.sources.users.select("user_id").where(F.col("user_id").isNotNull()).distinct(), KNOWN_USERS)
        wh.write(build.sources.items.select("item_id").where(F.col("item_id").isNotNull()).distinct(), KNOWN_ITEMS)
        refresh = cls(spark, wh, clean=clean, **options)
        if refresh.by_day:
            refresh.by_day.add(cleaned, INITIAL_BATCH)
        if refresh.refresh_users:
            latest = build.latest_event_per_user.select("user_id", F.col("date").alias("seen_at"), F.col("event_id").alias("seen_event"))
            first = build.dim_users.join(latest, "user_id", "left").withColumn(BATCH, F.lit(INITIAL_BATCH))
            wh.create_partitioned(first, USER_VERSIONS, BATCH)
        return refresh

    @property
    def checkpoint(self) -> str:
        return f"{self.warehouse.run_dir}/_checkpoints/star_refresh"

    # ---- running --------------------------------------------------------

    def start(
        self,
        feed_path: str,
        max_files_per_trigger: int | None = None,
        trigger_interval: str | None = None,
    ):
        """Start the stream over ``feed_path`` (a folder or a glob of Parquet files).

        By default an available-now trigger processes every file present in
        micro-batches and stops; ``trigger_interval`` (such as '1 minute')
        keeps the query running and picks up new files as they land.
        Restarting with the same warehouse resumes from its checkpoint.
        """
        reader = self.spark.readStream.schema(EVENT_FEED)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        writer = (
            reader.parquet(feed_path)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
        )
        if trigger_interval:
            writer = writer.trigger(processingTime=trigger_interval)
        else:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run(self, feed_path: str, max_files_per_trigger: int | None = None) -> None:
        """Process every file in ``feed_path`` and wait until done."""
        query = self.start(feed_path, max_files_per_trigger)
        query.awaitTermination()

    # ---- one micro-batch ------------------------------------------------

    def _table(self, session: SparkSession, name: str) -> DataFrame:
        """A table as the build stored it, read by its files."""
        return session.read.schema(session.table(self.warehouse.qualified(name)).schema).parquet(self.warehouse.path(name))

    def _before(self, session: SparkSession, name: str, batch_id: int) -> DataFrame:
        """Rows of earlier batches, read by path so this batch may overwrite its own."""
        rows = self.warehouse.read_partitions(name, BATCH, session)
        return rows.where(F.col(BATCH) < F.lit(batch_id))

    def _batch_rows(self, session: SparkSession, name: str, batch_id: int) -> DataFrame:
        rows = self.warehouse.read_partitions(name, BATCH, session)
        return rows.where(F.col(BATCH) == F.lit(batch_id)).drop(BATCH)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch; safe to run again for the same batch id.

        Lookups against the large stored tables (known ids, earlier events and
        dates, dimension users) go through the batch's own distinct keys. When
        the batch is at most ``BROADCAST_ROWS`` rows those keys are broadcast,
        so the stored table is scanned in place and never shuffled; larger
        batches fall back to shuffled joins.
        """
        session = batch.sparkSession
        wh = self.warehouse
        batch = batch.persist()
        try:
            rows = batch.count()
            small = F.broadcast if rows <= BROADCAST_ROWS else (lambda df: df)
            prior = (
                self._before(session, PROGRESS, batch_id)
                .agg(F.max("max_event_id").alias("e"), F.max("max_fact_id").alias("f"))
                .first()
            )
            next_event, next_fact = (prior["e"] or 0) + 1, (prior["f"] or 0) + 1

            accepted, rejected = self._accept(session, batch, small)
            wh.overwrite_partition(rejected, REJECTS, BATCH, batch_id)

            if self.clean:
                wh.overwrite_partition(
                    quality.quarantine_missing(accepted).select(
                        F.lit(None).cast(T.LongType()).alias("load_seq"), "feed_seq", *EVENT_COLUMNS
                    ),
                    QUARANTINE,
                    BATCH,
                    batch_id,
                )
                accepted = self._drop_repeats(session, quality.drop_missing(accepted), batch_id, small)

            numbered = add_surrogate_key(accepted, "event_id", "feed_seq", start=next_event)
            wh.overwrite_partition(numbered.select("event_id", "feed_seq", *EVENT_COLUMNS), EVENTS, BATCH, batch_id)
            events = self._batch_rows(session, EVENTS, batch_id)
            if self.by_day:
                self.by_day.add(events, batch_id)

            dates, stamps = events.select("date"), None
            if self.inserted_at is not None:
                day = F.date_trunc("day", self.inserted_at).cast(T.TimestampNTZType())
                stamps = small(batch.select("feed_seq", day.alias("__stamp"))).join(events.select("feed_seq", "event_id"), "feed_seq")
                dates = dates.union(stamps.select("__stamp").distinct())
            batch_dates = star.build_dim_date(dates)
            known = self._before(session, DIM_DATE, batch_id).select("date_id")
            seen = known.join(small(batch_dates.select("date_id")), "date_id")
            new_dates = batch_dates.join(seen, "date_id", "left_anti")
            if not self.fill_dates:
                new_dates = new_dates.select(
                    "date_id", *[F.lit(None).cast(new_dates.schema[c].dataType).alias(c) for c in new_dates.columns[1:]]
                )
            wh.overwrite_partition(new_dates, DIM_DATE, BATCH, batch_id)

            purchases = star.typed_purchases(events)
            buyer_ids = purchases.select(F.col("__uid").alias("user_id")).where(F.col("user_id").isNotNull()).distinct()
            dim_users = self._table(session, USERS).join(small(buyer_ids), "user_id")
            dim_item = self._table(session, "dim_item")
            rows = star.fact_rows(purchases, dim_item, dim_users)
            if stamps is not None:
                rows = rows.join(stamps.select("event_id", "__stamp"), "event_id").withColumn("date_id", F.col("__stamp"))
            facts = star.number_facts(rows, start=next_fact)
            wh.overwrite_partition(facts, FACTS, BATCH, batch_id)
            if self.refresh_users:
                self._refresh_users(session, events, batch_id, small)

            stored_facts = self._batch_rows(session, FACTS, batch_id)
            progress = attach_one_row(
                events.agg(F.max("event_id").alias("e")), stored_facts.agg(F.max("fact_id").alias("f"))
            )
            progress = progress.select(
                F.coalesce("e", F.lit(next_event - 1)).cast(T.LongType()).alias("max_event_id"),
                F.coalesce("f", F.lit(next_fact - 1)).cast(T.LongType()).alias("max_fact_id"),
            )
            wh.overwrite_partition(progress, PROGRESS, BATCH, batch_id)
        finally:
            batch.unpersist()

    def _refresh_users(self, session: SparkSession, events: DataFrame, batch_id: int, small) -> None:
        """Give users whose latest event came with this batch a new version, then store the newest ones as dim_users.

        Versions are kept by batch and compared with earlier batches only, so a
        replayed batch writes the same rows. An appended event is the latest if
        no known one has a later date; null dates rank lowest.
        """
        latest = star.latest_event_per_user(events).select("user_id", F.col("country").alias("__country"), F.col("device").alias("__device"), F.col("date").alias("__at"), F.col("event_id").alias("__event"))
        known = self._newest_users(self._before(session, USER_VERSIONS, batch_id).join(small(latest.select("user_id")), "user_id"))
        later = F.col("seen_at").isNull() | F.coalesce(F.col("__at") >= F.col("seen_at"), F.lit(False))
        changed = known.join(latest, "user_id").where(later).select(
            "user_id", "ltv", "date", F.col("__country").alias("country"), F.col("__device").alias("device"), F.col("__at").alias("seen_at"), F.col("__event").alias("seen_event")
        )
        self.warehouse.overwrite_partition(changed, USER_VERSIONS, BATCH, batch_id)
        newest = self._newest_users(self._before(session, USER_VERSIONS, batch_id + 1))
        self.warehouse.write_version(newest.select("user_id", "ltv", "date", "country", "device"), USERS, batch_id)

    @staticmethod
    def _newest_users(versions: DataFrame) -> DataFrame:
        newest = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc(BATCH)))
        return versions.withColumn("__rn", newest).where("__rn = 1").drop("__rn", BATCH)

    def _accept(self, session: SparkSession, batch: DataFrame, small):
        """Split the batch into rows with known (or null) user and item ids, and the rest."""
        def known(table: str, column: str, flag: str) -> DataFrame:
            ids = batch.select(column).where(F.col(column).isNotNull()).distinct()
            stored = self._table(session, table).select(column)
            return stored.join(small(ids), column).withColumn(flag, F.lit(True))

        joined = batch.join(known(KNOWN_USERS, "user_id", "__user_known"), "user_id", "left").join(
            known(KNOWN_ITEMS, "item_id", "__item_known"), "item_id", "left"
        )
        user_ok = F.col("user_id").isNull() | F.col("__user_known").isNotNull()
        item_ok = F.col("item_id").isNull() | F.col("__item_known").isNotNull()
        cols = batch.columns
        accepted = joined.where(user_ok & item_ok).select(*cols)
        reason = F.when(~user_ok & ~item_ok, F.lit("unknown_both")).when(~user_ok, F.lit("unknown_user")).otherwise(F.lit("unknown_item"))
        rejected = joined.where(~(user_ok & item_ok)).select(*cols, reason.alias("reason"))
        return accepted, rejected

    def _drop_repeats(self, session: SparkSession, rows: DataFrame, batch_id: int, small) -> DataFrame:
        """Drop rows repeating a stored event or an earlier row of this batch.

        Within the batch the first row per dedup key by feed_seq survives; it is
        then dropped too if any stored event of an earlier batch (the initial
        cleaned events included) has the same key, nulls equal. The stored
        events are probed with the batch's keys rather than joined whole.
        """
        first = quality.dedup_keep_first(rows, DEDUP_KEY, "feed_seq")
        keys = first.select(*[F.col(k).alias(f"__b_{k}") for k in DEDUP_KEY])
        if self.by_day:
            stored = self.by_day.rows(first).where(F.col(BATCH) < F.lit(batch_id)).select(*DEDUP_KEY)
        else:
            stored = self._before(session, EVENTS, batch_id).select(*DEDUP_KEY)
        probe = [stored[k].eqNullSafe(keys[f"__b_{k}"]) for k in DEDUP_KEY]
        hits = stored.join(small(keys), probe).select(*[f"__b_{k}" for k in DEDUP_KEY]).distinct()
        again = [first[k].eqNullSafe(hits[f"__b_{k}"]) for k in DEDUP_KEY]
        return first.join(hits, again, "left_anti")

    # ---- reading the maintained tables ---------------------------------

    # Tables are read by this run's files: later batches and builds don't change the rows.

    def table(self, name: str) -> DataFrame:
        """A maintained table without its batch column."""
        rows = self.warehouse.read_partitions(name, BATCH).drop(BATCH)
        return rows.drop("event_id") if name == FACTS else rows

    def appended(self, name: str) -> DataFrame:
        """Rows the stream added to a maintained table (batches 0 and later)."""
        rows = self.warehouse.read_partitions(name, BATCH).where(F.col(BATCH) > F.lit(INITIAL_BATCH)).drop(BATCH)
        return rows.drop("event_id") if name == FACTS else rows

    def appended_facts(self) -> DataFrame:
        """Appended facts beside the feed row that each came from: all fact columns, event_id, feed_seq, sold_at, event_country."""
        facts = self.warehouse.read_partitions(FACTS, BATCH).where(F.col(BATCH) > F.lit(INITIAL_BATCH)).drop(BATCH)
        events = self.appended(EVENTS).select("event_id", "feed_seq", F.col("date").alias("sold_at"), F.col("country").alias("event_country"))
        return facts.join(events, "event_id")

    def users(self) -> DataFrame:
        """dim_users as it is stored now."""
        return self.warehouse.current(USERS)
