"""The streaming refresh: appends, late events, replays and restarts."""

import uuid
from decimal import Decimal

from pyspark.sql import functions as F

from starmart import schemas
from starmart.plans.build import StarBuild
from starmart.sources.warehouse import Warehouse, storage_root
from starmart.streaming.refresh import DIM_DATE, EVENTS, FACTS, REJECTS, StarRefresh
from tests.fixture_rows import feed_rows, sources


def _stage(spark, folder, rows, tag):
    df = spark.createDataFrame(rows, schemas.EVENT_FEED)
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/delivery-{tag:05d}")


def _fresh(spark, clean=False):
    wh = Warehouse(spark, database=f"stream_test_{uuid.uuid4().hex[:8]}")
    build = StarBuild(sources(spark), wh)
    return StarRefresh.initialize(build, clean=clean)


def _feed_folder(spark):
    return f"{storage_root(spark)}/starmart-test-feed/{uuid.uuid4().hex}"


def test_each_delivery_appends_dates_and_facts(spark):
    refresh = _fresh(spark)
    folder = _feed_folder(spark)
    for i, row in enumerate(feed_rows()):
        _stage(spark, folder, [row], i)
    refresh.run(f"{folder}/delivery-*/*.parquet", max_files_per_trigger=1)
    facts = refresh.appended(FACTS).orderBy("fact_id").collect()
    assert [(r["fact_id"], r["price_in_usd"]) for r in facts] == [
        (5, Decimal("3.00")),
        (6, Decimal("60.00")),
        (7, Decimal("3.00")),
    ]
    assert refresh.table(DIM_DATE).count() == 6 + 2
    events = refresh.appended(EVENTS).orderBy("event_id").collect()
    assert [r["event_id"] for r in events] == [11, 12, 13, 14]
    # dim_users is not refreshed: user 4 keeps no country.
    assert facts[0]["country"] == "GB" and facts[0]["ltv"] == Decimal("0.00")


def test_starts_from_a_star_without_events(spark):
    wh = Warehouse(spark, database=f"stream_test_{uuid.uuid4().hex[:8]}")
    refresh = StarRefresh.initialize(StarBuild(sources(spark, events=[]), wh), clean=True)
    folder = _feed_folder(spark)
    _stage(spark, folder, feed_rows(), 0)
    refresh.run(f"{folder}/delivery-*/*.parquet")
    assert sorted(r["event_id"] for r in refresh.table(EVENTS).collect()) == [1, 2, 3]
    assert refresh.table(DIM_DATE).count() == 2
    assert sorted(r["fact_id"] for r in refresh.table(FACTS).collect()) == [1, 2]


def test_result_does_not_depend_on_batching(spark):
    one = _fresh(spark)
    folder = _feed_folder(spark)
    _stage(spark, folder, feed_rows(), 0)
    one.run(f"{folder}/delivery-*/*.parquet")
    many = _fresh(spark)
    folder2 = _feed_folder(spark)
    for i, row in enumerate(feed_rows()):
        _stage(spark, folder2, [row], i)
    many.run(f"{folder2}/delivery-*/*.parquet", max_files_per_trigger=1)
    assert sorted(one.table(FACTS).collect()) == sorted(many.table(FACTS).collect())
    assert sorted(one.table(DIM_DATE).collect()) == sorted(many.table(DIM_DATE).collect())


def test_replayed_batch_adds_nothing(spark):
    refresh = _fresh(spark)
    folder = _feed_folder(spark)
    rows = feed_rows()
    _stage(spark, folder, rows[:2], 0)
    refresh.run(f"{folder}/delivery-*/*.parquet")
    before = sorted(refresh.table(FACTS).collect())
    # Replaying the same batch id rewrites only its own partition.
    batch = spark.createDataFrame(rows[:2], schemas.EVENT_FEED)
    refresh.process_batch(batch, 0)
    refresh.process_batch(batch, 0)
    assert sorted(refresh.table(FACTS).collect()) == before
    _stage(spark, folder, rows[2:], 1)
    StarRefresh(spark, refresh.warehouse).run(f"{folder}/delivery-*/*.parquet")
    assert refresh.table(FACTS).count() == 7
    # Events and dates equal those of an uninterrupted run over the same feed.
    straight = _fresh(spark)
    other = _feed_folder(spark)
    _stage(spark, other, rows[:2], 0)
    _stage(spark, other, rows[2:], 1)
    straight.run(f"{other}/delivery-*/*.parquet", max_files_per_trigger=1)
    for name in (EVENTS, DIM_DATE, FACTS):
        assert sorted(refresh.table(name).collect()) == sorted(straight.table(name).collect())


def test_unknown_ids_are_rejected(spark):
    refresh = _fresh(spark)
    folder = _feed_folder(spark)
    # Made-up feed rows: an unknown user, a zero-padded item id, a null item.
    rows = [
        (1, 0, "99", "900", "US", "mobile", "purchase", "10", None),
        (2, 0, "1", "901", "US", "mobile", "purchase", "099", None),
        (3, 0, "1", "902", "US", "mobile", "add_to_cart", None, None),
    ]
    _stage(spark, folder, rows, 0)
    refresh.run(f"{folder}/delivery-*/*.parquet")
    rejected = {r["feed_seq"]: r["reason"] for r in refresh.table(REJECTS).collect()}
    assert rejected == {1: "unknown_user", 2: "unknown_item"}
    assert [r["feed_seq"] for r in refresh.appended(EVENTS).collect()] == [3]


def test_cleaning_variant_drops_repeats_and_quarantines(spark):
    refresh = _fresh(spark, clean=True)
    folder = _feed_folder(spark)
    rows = feed_rows()
    repeat_of_loaded = (10, 0, "1", "100", "XX", "desktop", "purchase", "12", rows[0][-1].replace(year=2020, month=11, day=2, hour=10, minute=5))
    no_country = (11, 0, "5", "501", " ", "desktop", "purchase", "13", rows[0][-1])
    _stage(spark, folder, rows + [repeat_of_loaded, no_country], 0)
    refresh.run(f"{folder}/delivery-*/*.parquet")
    facts = refresh.appended(FACTS).orderBy("fact_id").collect()
    # The re-sent purchase of feed row 1 collapses; the repeat of a loaded event is dropped.
    assert [(r["fact_id"], r["price_in_usd"]) for r in facts] == [(5, Decimal("3.00")), (6, Decimal("60.00"))]
    quarantined = refresh.table("events_with_missing_country").where(F.col("feed_seq").isNotNull())
    assert [r["feed_seq"] for r in quarantined.collect()] == [11]


def test_insert_time_stamp_and_bare_dates(spark):
    import datetime as dt

    wh = Warehouse(spark, database=f"stream_test_{uuid.uuid4().hex[:8]}")
    refresh = StarRefresh.initialize(StarBuild(sources(spark), wh), as_of=dt.date(2021, 3, 1), fill_dates=False)
    folder = _feed_folder(spark)
    _stage(spark, folder, feed_rows()[:1], 0)
    refresh.run(f"{folder}/delivery-*/*.parquet")
    fact = refresh.appended(FACTS).first()
    assert fact["date_id"] == dt.datetime(2021, 3, 1) and fact["day_of_week"] == "Monday" and fact["day"] == 1
    new_date = refresh.appended(DIM_DATE).first()
    assert new_date["date_id"] == dt.datetime(2021, 2, 1, 8) and new_date["year"] is None
