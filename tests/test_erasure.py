"""Users erased from every stored file; all rows are invented."""

import glob
import json
import uuid

import pyarrow.parquet as pq

from starmart import schemas
from starmart.operators import marts
from starmart.plans.build import CUSTOMER_VIEW, PRODUCT_VIEW, StarBuild
from starmart.plans.erasure import erase_users, stored_about_users
from starmart.sources.warehouse import Warehouse
from starmart.streaming.marts import StoredMarts
from starmart.streaming.refresh import EVENTS, FACTS, QUARANTINE, StarRefresh
from tests.fixture_rows import EVENTS as RAW_EVENTS
from tests.fixture_rows import USERS, feed_rows, sources


def _rows(df):
    return sorted(map(str, df.collect()))


def _ids_in_files(folder):
    """Every user id in any data file below ``folder``, hidden or not."""
    found = set()
    for file in glob.glob(f"{folder}/**/*.parquet", recursive=True):
        if "user_id" in pq.ParquetFile(file).schema_arrow.names:
            found |= set(map(str, pq.ParquetFile(file).read(["user_id"]).column(0).to_pylist()))
    return found


def _build(spark):
    users = [*USERS, ("x1", None, None)]
    events = [*RAW_EVENTS, ("01", "102", "US", "desktop", "purchase", "10", "2021-01-12 10:00:00"), (None, None, "US", "desktop", "purchase", "10", "2021-01-12 10:00:00")]
    return StarBuild(sources(spark, events=events, users=users), Warehouse(spark, database=f"erasure_test_{uuid.uuid4().hex[:8]}"))


def _requests(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "user_id string")


def test_erased_users_are_in_no_file_and_others_stay(spark):
    refresh = StarRefresh.initialize(_build(spark), clean=True, refresh_users=True, by_day=True)
    wh, stored = refresh.warehouse, StoredMarts(refresh.warehouse)
    for k, delivery in enumerate((feed_rows()[:1], feed_rows()[1:])):
        refresh.process_batch(spark.createDataFrame(delivery, schemas.EVENT_FEED), k)
    stored.refresh()
    assert {"1", "01", "3", "4"} <= _ids_in_files(wh.run_dir)
    tables = (EVENTS, QUARANTINE, FACTS)
    others = {t: _rows(refresh.table(t).where("user_id is null or cast(user_id as int) not in (1, 3, 4)")) for t in tables}
    dates = _rows(refresh.table("dim_date"))

    # User 4 has a batch alone, user 3 only quarantined events.
    report = {r.table_name: r for r in erase_users(wh, _requests(spark, "001", "3", "4", "4", "x1", None, "99")).collect()}
    assert not {"1", "01", "3", "4"} & _ids_in_files(wh.run_dir)
    assert {t: _rows(refresh.table(t)) for t in tables} == others and _rows(refresh.table("dim_date")) == dates
    assert all(r.rows_before == r.erased_rows + r.rows_after for r in report.values())
    assert report["events"].rows_after == len(others["events"]) and report["dim_users"].erased_rows == 3
    assert "events_by_day" in report and "known_user_ids" in report

    after = stored.refresh(anew=True)
    facts = refresh.table(FACTS)
    assert _rows(after[CUSTOMER_VIEW]) == _rows(marts.customer_purchase_summary(facts))
    assert _rows(after[PRODUCT_VIEW]) == _rows(marts.sales_by_item_category(facts, wh.read("dim_item")))
    assert {r.erased_rows for r in erase_users(wh, _requests(spark, "1", "3", "4")).collect()} == {0}


def test_published_marts_and_an_interrupted_erasure(spark):
    build = _build(spark)
    build.publish_marts()
    wh = build.warehouse
    name = wh.qualified(CUSTOMER_VIEW)
    users = _rows(wh.read("dim_users"))
    held = stored_about_users(wh, _requests(spark, "01", "x1", None)).collect()
    assert {r.user_id for r in held} == {1} and all(int(json.loads(r.stored_row)["user_id"]) == 1 for r in held)
    assert sum(r.table_name == "events" for r in held) == wh.read("events").where("user_id in ('1', '01')").count()
    assert spark.table(name).where("user_id = 1").count()
    # As if a run had stopped after the old files went and before the new ones came.
    wh.write(wh.read("dim_users"), "dim_users_remaining")
    spark.createDataFrame([], wh.read("dim_users").schema).write.mode("overwrite").parquet(wh.path("dim_users"))
    erase_users(wh, _requests(spark, "1"))
    assert _rows(wh.read("dim_users")) == [u for u in users if "user_id=1," not in u]
    assert stored_about_users(wh, _requests(spark, "1")).isEmpty()
    assert spark.table(name).count() and not spark.table(name).where("user_id = 1").count()


def test_no_requests_change_nothing(spark):
    build = _build(spark)
    build.publish_marts()
    report = erase_users(build.warehouse, _requests(spark, "x1", None).limit(0)).collect()
    assert report and all(r.erased_rows == 0 and r.rows_before == r.rows_after for r in report)


def test_warehouse_without_events(spark):
    build = StarBuild(sources(spark, events=[]), Warehouse(spark, database=f"erasure_test_{uuid.uuid4().hex[:8]}"))
    build.write_quarantine()
    build.publish_marts()
    report = {r.table_name: tuple(r)[1:] for r in erase_users(build.warehouse, _requests(spark, "1")).collect()}
    assert report["events"] == report["factsales"] == report["events_with_missing_country"] == (0, 0, 0)
    assert report["dim_users"] == (5, 1, 4)
