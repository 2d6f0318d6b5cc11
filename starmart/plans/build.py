"""The batch warehouse build as one composable plan.

Stages, in order: quarantine events without a country, number the rest in
load order, drop repeated events keeping the first loaded, then build the
item, user and date dimensions and the sales fact, and publish the marts.

With a ``Warehouse`` the build writes the cleaned events once and every
later stage reads the stored copy, so the numbering and dedup shuffles run
once however many dimensions, marts and analyses follow. Dimensions and the
fact are stored the same way. Without one, everything stays a lazy plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import integer_id
from starmart.operators import checks, constraints, marts, quality, star
from starmart.schemas import DEDUP_KEY, EVENT_COLUMNS, ITEM_COLUMNS, USER_COLUMNS
from starmart.sources.tables import RawSources
from starmart.sources.warehouse import Warehouse

# Comparison used by the collated build: ignores letter case and accents.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"

# Names of the stored tables and published views.
EVENTS_TABLE = "events"
QUARANTINE_TABLE = "events_with_missing_country"
PROFILE_TABLE = "MissingValuesSummary"
# Tables the streaming refresh appends to. They are stored partitioned by
# batch_id, the batch build being batch -1, so a stream can take over the
# stored star in place; the build itself reads only its own batch.
BATCH_COLUMN = "batch_id"
BUILD_BATCH = -1
STREAMED_TABLES = (EVENTS_TABLE, QUARANTINE_TABLE, "dim_date", "factsales")
CUSTOMER_VIEW = "CustomerPurchaseSummary"
PRODUCT_VIEW = "SalesByItemCategory"
LTV_VIEW = "UserLTVSummary"


class StarBuild:
    """Lazily built stages of the warehouse over one set of raw sources.

    ``collated=True`` builds with case- and accent-insensitive text
    comparison in the dedup key and the purchase test; the survivor of each
    collapsed group keeps its own text.
    """

    def __init__(
        self,
        sources: RawSources,
        warehouse: Warehouse | None = None,
        collated: bool = False,
        rows_per_bucket: int | None = None,
    ) -> None:
        self.sources = sources
        self.warehouse = warehouse
        self.collated = collated
        self._bucket_kw = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
        self._suffix = "_collated" if collated else ""

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        if self.warehouse is None:
            return df
        if name not in STREAMED_TABLES:
            return self.warehouse.write(df, name + self._suffix)
        columns = df.columns
        provenance = []
        if name in (EVENTS_TABLE, QUARANTINE_TABLE):
            # Rows appended later by the stream carry their feed sequence number.
            provenance = [F.lit(None).cast(T.LongType()).alias("feed_seq")]
        stored = self.warehouse.create_partitioned(
            df.select(*columns, *provenance, F.lit(BUILD_BATCH).alias(BATCH_COLUMN)),
            name + self._suffix,
            BATCH_COLUMN,
        )
        return stored.where(F.col(BATCH_COLUMN) == F.lit(BUILD_BATCH)).select(*columns)

    # ---- cleaning -------------------------------------------------------

    @cached_property
    def quarantined(self) -> DataFrame:
        """Raw events with a missing country, unchanged."""
        return quality.quarantine_missing(self.sources.events, "country")

    @cached_property
    def kept(self) -> DataFrame:
        """Raw events that keep a country."""
        return quality.drop_missing(self.sources.events, "country")

    @cached_property
    def numbered(self) -> DataFrame:
        """Kept events with event_id 1..N in load_seq order."""
        return constraints.add_surrogate_key(self.kept, "event_id", "load_seq", **self._bucket_kw)

    def _text_key(self, c: str) -> Column:
        return F.collate(F.col(c), CASE_ACCENT_INSENSITIVE) if self.collated else F.col(c)

    @cached_property
    def cleaned(self) -> DataFrame:
        """Cleaned events: event_id and the seven raw columns, stored once."""
        keys = {k: self._text_key(k) for k in DEDUP_KEY if k != "date"}
        deduped = quality.dedup_keep_first(
            self.numbered.select("event_id", *EVENT_COLUMNS), DEDUP_KEY, "event_id", keys
        )
        return self._store(deduped, EVENTS_TABLE)

    def write_quarantine(self) -> DataFrame:
        """Store the quarantined events as their own table."""
        return self._store(self.quarantined, QUARANTINE_TABLE)

    @cached_property
    def removed_by_dedup(self) -> DataFrame:
        """Audit of the dedup: removed events beside the survivor of their key."""
        return quality.removed_by_dedup(self.numbered, DEDUP_KEY, "event_id")

    # ---- dimensions and fact -------------------------------------------

    @cached_property
    def _dim_item_and_rejects(self):
        return star.build_dim_item(self.sources.items)

    @cached_property
    def dim_item(self) -> DataFrame:
        """Item dimension, stored as dim_item; rejected ids stored beside it."""
        self._store(self._dim_item_and_rejects[1], "dim_item_rejects")
        return self._store(self._dim_item_and_rejects[0], "dim_item")

    @property
    def item_rejects(self) -> DataFrame:
        return self._dim_item_and_rejects[1]

    @cached_property
    def _dim_users_and_rejects(self):
        return star.build_dim_users(self.sources.users, self.cleaned)

    @cached_property
    def dim_users(self) -> DataFrame:
        """User dimension, stored as dim_users; rejected ids stored beside it."""
        self._store(self._dim_users_and_rejects[1], "dim_users_rejects")
        return self._store(self._dim_users_and_rejects[0], "dim_users")

    @property
    def user_rejects(self) -> DataFrame:
        return self._dim_users_and_rejects[1]

    @cached_property
    def dim_date(self) -> DataFrame:
        return self._store(star.build_dim_date(self.cleaned), "dim_date")

    def _purchase_test(self) -> Column:
        if self.collated:
            return F.collate(F.col("type"), CASE_ACCENT_INSENSITIVE) == F.lit(star.PURCHASE)
        return star.is_purchase()

    @cached_property
    def purchases(self) -> DataFrame:
        """Cleaned purchase events with their integer ids."""
        return star.typed_purchases(self.cleaned, self._purchase_test())

    @cached_property
    def fact(self) -> DataFrame:
        """The sales fact, fact_id 1..N in event_id order, stored as factsales.

        The stored table also names each fact's event.

        The joined rows are staged once before numbering, which reads them
        twice (per-bucket counts, then the numbered rows); this keeps the
        dimension joins from running twice.
        """
        rows = star.fact_rows(self.purchases, self.dim_item, star.user_values(self.sources.users))
        if self.warehouse is not None:
            rows = self.warehouse.write(rows, "factsales_staged" + self._suffix)
        return self._store(star.number_facts(rows, **self._bucket_kw), "factsales").drop("event_id")

    @cached_property
    def unmatched_purchases(self) -> DataFrame:
        return star.unmatched_purchases(self.purchases, self.dim_item, star.user_values(self.sources.users))

    @cached_property
    def latest_event_per_user(self) -> DataFrame:
        return star.latest_event_per_user(self.cleaned)

    def cleaned_user_ids(self) -> DataFrame:
        """Integer user ids of cleaned events (one row per event)."""
        return self.cleaned.select(integer_id("user_id").alias("user_id"))

    # ---- marts ----------------------------------------------------------

    @cached_property
    def mart_facts(self) -> DataFrame:
        return marts.mart_facts(self.fact)

    @cached_property
    def customer_mart(self) -> DataFrame:
        return marts.customer_purchase_summary(self.fact)

    @cached_property
    def product_mart(self) -> DataFrame:
        return marts.sales_by_item_category(self.fact, self.dim_item)

    @cached_property
    def ltv_mart(self) -> DataFrame:
        return marts.user_ltv_summary(self.dim_users, self.fact)

    def publish_marts(self, materialize: bool = False) -> dict[str, DataFrame]:
        """Register the three marts by name and return their rows in this build.

        Requires a warehouse. By default each mart is a view that reads the
        stored fact and dimensions by name, so rows appended to the fact later
        show without republishing; the returned rows come from this build's own
        files, whatever later builds do to the names. ``materialize=True`` stores each mart as a
        table instead: a snapshot that is cheap to read and must be
        republished after the fact changes.
        """
        if self.warehouse is None:
            raise ValueError("publishing marts needs a warehouse")
        wh = self.warehouse
        if materialize:
            return {
                CUSTOMER_VIEW: wh.write(self.customer_mart, CUSTOMER_VIEW + self._suffix),
                PRODUCT_VIEW: wh.write(self.product_mart, PRODUCT_VIEW + self._suffix),
                LTV_VIEW: wh.write(self.ltv_mart, LTV_VIEW + self._suffix),
            }
        # The views read these tables by name; a stage is stored on first access.
        _ = (self.fact, self.dim_item, self.dim_users)
        fact_t = wh.qualified("factsales" + self._suffix)
        item_t = wh.qualified("dim_item" + self._suffix)
        user_t = wh.qualified("dim_users" + self._suffix)
        wh.publish_view(CUSTOMER_VIEW + self._suffix, marts.customer_purchase_summary_sql(fact_t))
        wh.publish_view(PRODUCT_VIEW + self._suffix, marts.sales_by_item_category_sql(fact_t, item_t))
        wh.publish_view(LTV_VIEW + self._suffix, marts.user_ltv_summary_sql(fact_t, user_t))
        return {CUSTOMER_VIEW: self.customer_mart, PRODUCT_VIEW: self.product_mart, LTV_VIEW: self.ltv_mart}

    # ---- profiling and checks ------------------------------------------

    def missing_profile(self) -> DataFrame:
        """Missing-value counts of all sixteen raw columns."""
        return quality.missing_counts(
            {
                "events": (self.sources.events, EVENT_COLUMNS),
                "items": (self.sources.items, ITEM_COLUMNS),
                "users": (self.sources.users, USER_COLUMNS),
            }
        )

    def write_missing_profile(self) -> DataFrame:
        return self._store(self.missing_profile(), PROFILE_TABLE)

    def key_violations(self) -> DataFrame:
        return checks.key_violations(self.sources.items, self.sources.users)

    def reference_violations(self) -> DataFrame:
        s = self.sources
        return checks.reference_violations(
            s.events, s.items, s.users, self.fact, self.dim_users, self.dim_item, self.dim_date
        )

    def schema_violations(self) -> DataFrame:
        return checks.schema_violations(self.sources.items, self.sources.users, self.purchases)

    def quality_audit(self) -> DataFrame:
        s = self.sources
        return checks.quality_audit(
            self.missing_profile(),
            quality.duplicate_rows(s.items, ITEM_COLUMNS),
            quality.duplicate_rows(s.users, USER_COLUMNS),
            quality.duplicate_keys(s.items, ["item_id"]),
            quality.duplicate_keys(s.users, ["user_id"]),
            quality.duplicate_events(self.kept),
            self.reference_violations(),
            self.schema_violations(),
            relations=[
                "site_events.user_id",
                "site_events.item_id",
                "factsales.user_id",
                "factsales.item_id",
                "factsales.date_id",
            ],
            schema_tables=["catalog_items", "site_users", "events"],
        )

    def stage_counts(self) -> DataFrame:
        return quality.row_counts(
            {
                "raw": self.sources.events,
                "quarantined": self.quarantined,
                "kept": self.kept,
                "deduplicated": self.cleaned,
                "facts": self.fact,
                "dim_users": self.dim_users,
                "dim_item": self.dim_item,
                "dim_date": self.dim_date,
            }
        )
