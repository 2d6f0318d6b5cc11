"""Users and marts stored as tables and kept current by the stream; feed rows are invented."""

import uuid

from starmart import schemas
from starmart.operators import marts
from starmart.plans.build import CUSTOMER_VIEW, LTV_VIEW, PRODUCT_VIEW, StarBuild
from starmart.sources.warehouse import Warehouse
from starmart.streaming.marts import StoredMarts, refresh_report
from starmart.streaming.refresh import FACTS, StarRefresh
from tests.fixture_rows import feed_rows, sources


def _start(spark, **options):
    wh = Warehouse(spark, database=f"stored_test_{uuid.uuid4().hex[:8]}")
    return StarRefresh.initialize(StarBuild(sources(spark), wh), **options)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_users_are_the_same_for_any_batches_and_after_a_replay(spark):
    feed = [spark.createDataFrame([row], schemas.EVENT_FEED) for row in feed_rows()]
    whole = spark.createDataFrame(feed_rows(), schemas.EVENT_FEED)
    one, many = _start(spark, clean=True, refresh_users=True), _start(spark, clean=True, refresh_users=True)
    before = one.users()
    first = _rows(before)
    one.process_batch(whole, 0)
    for k, delivery in enumerate(feed):
        many.process_batch(delivery, k)
    after = _rows(one.users())
    assert after == _rows(many.users()) != first
    many.process_batch(feed[-1], len(feed) - 1)
    assert _rows(many.users()) == after
    assert _rows(before) == first, "rows handed out earlier stay"
    assert _rows(spark.table(one.warehouse.qualified("dim_users"))) == after


def test_stored_marts_catch_up_and_then_stay(spark):
    refresh = _start(spark)
    stored = StoredMarts(refresh.warehouse)
    before = stored.refresh()
    for k, row in enumerate(feed_rows()):
        refresh.process_batch(spark.createDataFrame([row], schemas.EVENT_FEED), k)
        if k == 1:
            stored.refresh()
    facts, wh = refresh.table(FACTS), refresh.warehouse
    after = stored.refresh()
    expected = {
        CUSTOMER_VIEW: marts.customer_purchase_summary(facts),
        PRODUCT_VIEW: marts.sales_by_item_category(facts, wh.read("dim_item")),
        LTV_VIEW: marts.user_ltv_summary(wh.read("dim_users"), facts),
    }
    for name, mart in expected.items():
        assert after[name].columns == mart.columns and _rows(after[name]) == _rows(mart)
        assert _rows(spark.table(wh.qualified(name))) == _rows(mart)
    assert any(r.changed_rows for r in refresh_report(before, after).collect())
    assert {r.changed_rows for r in refresh_report(after, stored.refresh()).collect()} == {0}


def test_marts_of_one_build_survive_the_next(spark):
    database = f"stored_test_{uuid.uuid4().hex[:8]}"
    first = StarBuild(sources(spark), Warehouse(spark, database=database)).publish_marts()
    rows = {name: _rows(df) for name, df in first.items()}
    StarBuild(sources(spark, events=[]), Warehouse(spark, database=database)).publish_marts()
    assert {name: _rows(df) for name, df in first.items()} == rows
    assert all(spark.table(f"{database}.{name}").count() == 0 for name in first)
