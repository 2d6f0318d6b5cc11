"""Physical plans: built-in functions only, pushdown, partial limits, and skew."""

import contextlib
import datetime as dt
import io
import random

import pytest
from pyspark.sql import functions as F

from starmart import schemas
from starmart.operators import analytics, constraints, marts, quality, star
from starmart.plans.build import StarBuild
from starmart.sources.tables import RawSources
from starmart.sources.warehouse import Warehouse
from tests.fixture_rows import ITEMS, USERS

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def skewed_events(spark, n=3000, seed=3):
    """Made-up events where one account owns a third of all rows, many repeated."""
    rng = random.Random(seed)
    base = dt.datetime(2020, 11, 1)
    rows = []
    for i in range(n):
        if i % 3 == 0:
            user, session, item = "1", "100", str(10 + rng.randrange(2))
            when = base + dt.timedelta(seconds=rng.randrange(20))
        else:
            user, session, item = str(rng.randrange(2, 6)), str(rng.randrange(200, 260)), str(10 + rng.randrange(4))
            when = base + dt.timedelta(seconds=rng.randrange(5000))
        kind = rng.choice(["add_to_cart", "purchase"])
        country = rng.choice(["US", "DE", None, " ", "US\t"])
        rows.append((i * 3 + 1, user, session, country, "desktop", kind, item, when))
    return rows


@pytest.fixture(scope="module")
def skew_build(spark):
    src = RawSources(
        events=spark.createDataFrame(skewed_events(spark), schemas.SITE_EVENTS).repartition(6),
        items=spark.createDataFrame(ITEMS, schemas.CATALOG_ITEMS),
        users=spark.createDataFrame(USERS, schemas.SITE_USERS),
    )
    return StarBuild(src, Warehouse(spark, database="plan_tests"), rows_per_bucket=97)


def test_no_python_in_core_plans(skew_build):
    for df in (skew_build.cleaned, skew_build.fact, skew_build.customer_mart, skew_build.dim_users,
               skew_build.removed_by_dedup):
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES)


def test_dedup_limits_each_key_before_the_shuffle(skew_build):
    text = plan(quality.dedup_keep_first(skew_build.numbered))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_latest_event_limits_each_user_before_the_shuffle(skew_build):
    text = plan(star.latest_event_per_user(skew_build.cleaned))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_references_are_checked_without_sorting(spark):
    child = spark.createDataFrame([("a",), ("a",), ("b",), (None,), ("c",)], "k string")
    parent = spark.createDataFrame([("b",), ("b",), (None,), ("d",)], "k string")
    found = constraints.foreign_key_violations(child, "k", parent, "k", "r")
    assert sorted(map(tuple, found.collect())) == [("r", "a", 2), ("r", "c", 1)]
    assert "Join" not in plan(found) and "Sort" not in plan(found)


def test_funnel_keeps_one_row_per_session(spark, skew_build):
    text = plan(analytics.funnel_conversion(skew_build.cleaned))
    assert "Expand" not in text
    rows = [("1", "7", "a"), ("1", "7", "b"), ("1", "8", "a"), (None, "7", "a"), (None, "9", "b"), ("2", None, "a"), ("2", "7", "x")]
    found = analytics.funnel_conversion(spark.createDataFrame(rows, "user_id string, ga_session_id string, type string"), ["a", "b", "c"])
    assert [tuple(r)[:4] for r in found.orderBy("step_number").collect()] == [(1, "a", 3, 1), (2, "b", 2, 1), (3, "c", 0, 0)]


def test_purchase_filter_and_columns_reach_the_scan(skew_build):
    text = plan(skew_build.purchases.select("event_id"))
    assert "EqualTo(type,purchase)" in text
    facts = marts.customer_purchase_summary(skew_build.fact)
    scan = [line for line in plan(facts).splitlines() if "ReadSchema" in line]
    assert scan and all("brand" not in line and "category" not in line for line in scan)


def test_skewed_input_matches_brute_force(spark, skew_build):
    rows = skewed_events(spark)
    kept = [r for r in rows if r[3] is not None and r[3].strip(" ")]
    kept.sort(key=lambda r: r[0])
    first = {}
    for event_id, r in enumerate(kept, start=1):
        key = (r[2], r[1], r[6], r[5], r[4], r[7])
        first.setdefault(key, event_id)
    got = sorted(r["event_id"] for r in skew_build.cleaned.collect())
    assert got == sorted(first.values())
    numbered = {r["load_seq"]: r["event_id"] for r in skew_build.numbered.collect()}
    assert [numbered[r[0]] for r in kept] == list(range(1, len(kept) + 1))
    latest = {r["user_id"]: r["event_id"] for r in skew_build.latest_event_per_user.collect()}
    by_user = {}
    for event_id, r in ((e, r) for e, r in enumerate(kept, start=1) if e in set(first.values())):
        cur = by_user.get(int(r[1]))
        if cur is None or (r[7], event_id) > cur:
            by_user[int(r[1])] = (r[7], event_id)
    assert latest == {u: e for u, (_, e) in by_user.items()}
    assert skew_build.fact.agg(F.count(F.lit(1))).first()[0] == skew_build.fact.select("fact_id").distinct().count()
