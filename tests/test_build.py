"""The batch build on a hand-made input with known results."""

from decimal import Decimal

import pytest

from starmart.operators import quality
from starmart.plans.build import StarBuild
from tests.fixture_rows import sources


@pytest.fixture(scope="module")
def build(spark):
    return StarBuild(sources(spark))


def test_quarantine_and_numbering(build):
    assert build.quarantined.count() == 2
    numbered = sorted(r["event_id"] for r in build.numbered.collect())
    assert numbered == list(range(1, 11))


def test_dedup_keeps_first_and_ignores_country(build):
    kept = sorted(r["event_id"] for r in build.cleaned.collect())
    assert kept == [1, 2, 4, 5, 6, 8, 9, 10]
    removed = {r["event_id"]: (r["kept_event_id"], r["same_country"]) for r in build.removed_by_dedup.collect()}
    assert removed == {3: (2, True), 7: (6, False)}


def test_duplicate_check_uses_seven_columns(build):
    groups = quality.duplicate_events(build.kept).collect()
    assert [(g["item_id"], g["duplicate_count"]) for g in groups] == [("10", 2)]
    assert quality.duplicate_events(build.cleaned).count() == 0


def test_dedup_is_idempotent(build):
    again = quality.dedup_keep_first(build.cleaned)
    assert sorted(again.collect()) == sorted(build.cleaned.collect())


def test_missing_profile(build):
    profile = {(r["table_name"], r["column_name"]): r["missing_count"] for r in build.missing_profile().collect()}
    assert len(profile) == 16
    nonzero = {k: v for k, v in profile.items() if v}
    assert nonzero == {("items", "variant"): 2, ("events", "country"): 2, ("events", "ga_session_id"): 1}


def test_dim_users_latest_event(build):
    dims = {r["user_id"]: (r["country"], r["device"]) for r in build.dim_users.collect()}
    assert dims == {
        1: ("CA", "mobile"),
        2: ("DE", "tablet"),
        3: (None, None),
        4: (None, None),
        5: ("US", "tablet"),
    }


def test_dim_date_is_distinct_seconds(build):
    days = [r["day_of_week"] for r in build.dim_date.orderBy("date_id").collect()]
    assert days == ["Monday", "Monday", "Thursday", "Thursday", "Friday", "Sunday"]


def test_fact(build):
    facts = build.fact.orderBy("fact_id").collect()
    assert [r["fact_id"] for r in facts] == [1, 2, 3, 4]
    assert [r["price_in_usd"] for r in facts] == [Decimal(x) for x in ("60.00", "12.50", "48.00", "12.50")]
    assert facts[3]["ga_session_id"] is None
    assert facts[2]["country"] == "DE" and facts[2]["ltv"] == Decimal("50.50")


def test_marts(build):
    m1 = sorted(tuple(r) for r in build.customer_mart.collect())
    assert m1 == [
        (1, "US", "desktop", 1, Decimal("72.50"), Decimal("36.250000")),
        (2, "DE", "mobile", 1, Decimal("48.00"), Decimal("48.000000")),
    ]
    m2 = sorted(tuple(r) for r in build.product_mart.collect())
    assert m2 == [
        ("Apparel", "Zip Hoodie", "Acme", 2, Decimal("108.00"), Decimal("54.000000")),
        ("Drinkware", "Mug, Large", "Bolt", 1, Decimal("12.50"), Decimal("12.500000")),
    ]
    m3 = sorted(tuple(r) for r in build.ltv_mart.collect())
    assert m3 == [
        (1, Decimal("100.00"), 2, Decimal("72.50"), Decimal("36.250000")),
        (2, Decimal("50.50"), 1, Decimal("48.00"), Decimal("48.000000")),
    ]


def test_users_without_events(build):
    row = quality.users_without_events(build.dim_users, build.cleaned_user_ids()).first()
    assert tuple(row) == (2, 5, Decimal("40.0000"))


def test_unmatched_purchases_empty(build):
    assert build.unmatched_purchases.count() == 0


def test_case_sensitive_purchase(spark):
    from tests.fixture_rows import EVENTS

    odd = EVENTS + [("5", "501", "US", "desktop", "Purchase", "13", "2021-01-31 10:00:00")]
    plain = StarBuild(sources(spark, events=odd))
    collated = StarBuild(sources(spark, events=odd), collated=True)
    assert plain.fact.count() == 4
    assert collated.fact.count() == 5


def test_conflicting_and_padded_ids_are_rejected(spark):
    from tests.fixture_rows import ITEMS, USERS

    items = ITEMS + [("10", "Zip Hoodie", "Acme", "M", "Apparel", Decimal("60.00")), ("x1", "Bad", "B", None, "C", None)]
    users = USERS + [("007", Decimal("1.00"), None), ("7", Decimal("2.00"), None), ("1", Decimal("100.00"), None)]
    b = StarBuild(sources(spark, items=items, users=users))
    assert sorted(r["item_id"] for r in b.dim_item.collect()) == [10, 11, 12, 13]
    rejects = {(r["key_value"], r["reason"]) for r in b.user_rejects.collect()}
    assert rejects == {("7", "conflict"), ("1", "conflict")}
    assert ("x1", "not_integer") in {(r["key_value"], r["reason"]) for r in b.item_rejects.collect()}
    assert 1 not in {r["user_id"] for r in b.dim_users.collect()}


def test_marts_published_as_views_and_tables(spark):
    import uuid

    from starmart.sources.warehouse import Warehouse

    wh = Warehouse(spark, database=f"marts_{uuid.uuid4().hex[:8]}")
    b = StarBuild(sources(spark), wh)
    views = b.publish_marts()
    tables = b.publish_marts(materialize=True)
    for name, view in views.items():
        assert sorted(view.collect()) == sorted(tables[name].collect())
    assert sorted(spark.table(wh.qualified("UserLTVSummary")).collect()) == sorted(b.ltv_mart.collect())
