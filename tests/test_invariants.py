"""Random small inputs (made up by hypothesis): the build agrees with a
plain-Python statement of the rules and keeps its invariants."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import quality
from starmart.plans.build import StarBuild
from starmart.sources.tables import RawSources
from tests.fixture_rows import ITEMS, USERS

STAMPS = [dt.datetime(2020, 11, 2, 10, 0), dt.datetime(2020, 11, 2, 10, 5), dt.datetime(2021, 1, 1), None]

event = st.tuples(
    st.sampled_from(["1", "2", "3", "0002", "x", "99"]),
    st.sampled_from(["100", "101", None, "", "abc"]),
    st.sampled_from(["US", "DE", "", " ", None, "US\t"]),
    st.sampled_from(["desktop", "mobile", None]),
    st.sampled_from(["purchase", "add_to_cart", "Purchase"]),
    st.sampled_from(["10", "11", "12", "13", "99", None]),
    st.sampled_from(STAMPS),
)


def as_int(s):
    if s is None or not s or not all(c in "0123456789" for c in s.lstrip("-")) or s in ("-", ""):
        return None
    return int(s)


def brute(rows):
    kept = [r for r in rows if r[3] is not None and r[3].strip(" ")]
    numbered = [(i + 1, r) for i, r in enumerate(sorted(kept, key=lambda r: r[0]))]
    first = {}
    for event_id, r in numbered:
        first.setdefault((r[2], r[1], r[6], r[5], r[4], r[7]), event_id)
    survivors = [(e, r) for e, r in numbered if e in set(first.values())]
    prices = {int(i[0]): i[5] for i in ITEMS}
    users = {int(u[0]): u[1] for u in USERS}
    facts = []
    for e, r in survivors:
        uid, iid, sid = as_int(r[1]), as_int(r[6]), as_int(r[2])
        if r[5] != "purchase" or uid is None or iid is None or (r[2] is not None and sid is None):
            continue
        if iid in prices and uid in users:
            facts.append((e, uid, iid, prices[iid], sid))
    return len(kept), sorted(first.values()), facts


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(event, min_size=1, max_size=40), st.integers(1, 5))
def test_build_matches_rules(spark, rows, parts):
    rows = [(i * 7 + 3, *r) for i, r in enumerate(rows)]
    src = RawSources(
        events=spark.createDataFrame(rows, schemas.SITE_EVENTS).repartition(parts),
        items=spark.createDataFrame(ITEMS, schemas.CATALOG_ITEMS),
        users=spark.createDataFrame(USERS, schemas.SITE_USERS),
    )
    b = StarBuild(src, rows_per_bucket=7)
    n_kept, kept_ids, facts = brute(rows)
    assert b.kept.count() == n_kept and b.quarantined.count() == len(rows) - n_kept
    assert sorted(r["event_id"] for r in b.cleaned.collect()) == kept_ids
    assert quality.dedup_keep_first(b.cleaned).count() == len(kept_ids)
    got = [(r["fact_id"], r["user_id"], r["item_id"], r["price_in_usd"], r["ga_session_id"])
           for r in b.fact.orderBy("fact_id").collect()]
    assert got == [(i + 1, *f[1:]) for i, f in enumerate(facts)]
    mart_total = sum((f[3] for f in facts if f[4] is not None), Decimal("0"))
    for mart in (b.customer_mart, b.product_mart, b.ltv_mart):
        total = mart.agg(F.sum("total_revenue")).first()[0] or Decimal("0")
        assert total == mart_total


def test_checksum_sees_moved_values_and_repeats(spark):
    def checksum(*rows):
        return quality.content_checksum(spark.createDataFrame(rows, "a string, b string").repartition(3)).first()

    rows = [("x", None), ("", "y"), ("1:x", "z")]
    assert checksum(*rows) == checksum(*reversed(rows))
    others = [[(None, "x"), *rows[1:]], [rows[0], (None, "y"), rows[2]], [*rows, rows[0]], [rows[0], rows[0], rows[2]], [*rows[:2], ("1", "x:z")]]
    assert all(checksum(*other) != checksum(*rows) for other in others)
