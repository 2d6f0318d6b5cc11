"""Jobs whose results have no exact SQL statement, checked against brute force."""

import math
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.operators import analytics
from starmart.plans import queries as jobs
from starmart.plans.build import StarBuild
from starmart.sources.tables import RawSources
from tests.fixture_rows import EVENTS, sources


@pytest.fixture(scope="module")
def small_dir(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_sessions_approx_within_bounds(spark, small_dir):
    got = {(r["country"], r["device"]): (r["exact_events"], r["approx_sessions"])
           for r in jobs.distinct_sessions_approx(spark, small_dir).collect()}
    cleaned = StarBuild(RawSources.from_dir(spark, small_dir)).cleaned.where(F.col("ga_session_id").isNotNull())
    exact = {
        (r["country"], r["device"]): (r["n"], r["s"])
        for r in cleaned.groupBy("country", "device")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct("user_id", "ga_session_id")).alias("s"))
        .collect()
    }
    assert set(got) == set(exact)
    for key, (n, s) in exact.items():
        events, approx = got[key]
        assert events == n
        if s < 100:
            assert approx == s
        else:
            assert abs(approx - s) <= 0.05 * s


def _rank_ok(value, values, p):
    n = len(values)
    tol = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - p * n) <= tol for r in ranks)


def test_ltv_by_country_approx_ranks(spark, small_dir):
    b = StarBuild(RawSources.from_dir(spark, small_dir))
    groups = {}
    for r in b.dim_users.select("country", "ltv").collect():
        groups.setdefault(r["country"], []).append(r["ltv"])
    rows = jobs.ltv_by_country_approx(spark, small_dir).collect()
    assert {r["country"] for r in rows} == set(groups)
    for r in rows:
        vals = sorted(v for v in groups[r["country"]] if v is not None)
        assert r["users"] == len(groups[r["country"]])
        if not vals:
            assert r["q1_ltv"] is None
            continue
        assert r["min_ltv"] == vals[0] and r["max_ltv"] == vals[-1]
        assert r["q1_ltv"] <= r["median_ltv"] <= r["q3_ltv"]
        for col, p in (("q1_ltv", 0.25), ("median_ltv", 0.5), ("q3_ltv", 0.75)):
            assert _rank_ok(r[col], vals, p), (r["country"], col)


def test_high_ltv_users_approx_bounds(spark, small_dir):
    exact = {r["user_id"]: r for r in jobs.high_ltv_users(spark, small_dir).collect()}
    approx = {r["user_id"]: r for r in jobs.high_ltv_users_approx(spark, small_dir).collect()}
    b = StarBuild(RawSources.from_dir(spark, small_dir))
    buyers = (
        b.mart_facts.select("user_id").distinct().join(b.dim_users, "user_id").where(F.col("ltv").isNotNull())
    )
    vals = sorted(r["ltv"] for r in buyers.collect())
    n = len(vals)
    must = vals[math.ceil(0.91 * n) - 1]
    never = vals[math.floor(0.89 * n) - 1]
    for r in buyers.collect():
        if r["ltv"] >= must:
            assert r["user_id"] in approx
        if r["ltv"] < never:
            assert r["user_id"] not in approx
    for uid, r in approx.items():
        if uid in exact:
            assert tuple(r) == tuple(exact[uid])


def _fold(s):
    if s is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFD", s.casefold()) if not unicodedata.combining(c))


def test_collated_fact_matches_brute_force(spark):
    # Made-up events: case and accent variants of the same purchase.
    extra = [
        ("5", "501", "US", "Desktop", "Purchase", "13", "2021-01-31 10:00:00"),
        ("5", "501", "US", "desktop", "PURCHASE", "13", "2021-01-31 10:00:00"),
        ("1", "102", "Canadá", "mobile", "purchase", "10", "2021-01-30 10:00:00"),
        ("1", "102", "Canada", "mobilé", "purchase", "10", "2021-01-30 10:00:00"),
    ]
    events = EVENTS + extra
    got = StarBuild(sources(spark, events=events), collated=True).fact.orderBy("fact_id").collect()
    kept = [(i + 1, e) for i, e in enumerate(e for e in events if e[2] is not None and e[2].strip(" "))]
    seen, survivors = set(), []
    for event_id, e in kept:
        key = (_fold(e[1]), _fold(e[0]), _fold(e[5]), _fold(e[4]), _fold(e[3]), e[6])
        if key not in seen:
            seen.add(key)
            survivors.append((event_id, e))
    purchases = [(i, e) for i, e in survivors if _fold(e[4]) == "purchase"]
    assert [r["fact_id"] for r in got] == list(range(1, len(purchases) + 1))
    assert [(r["country"], r["device"]) for r in got] == [(e[2], e[3]) for _, e in purchases]


def test_analytics_plan_report_holds_every_result(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    report = Counter(r["analysis"] for r in jobs.analytics_plan_report(spark, source).collect())
    for name in ("revenue_by_country_device", "top_device_by_country", "ltv_by_country", "category_revenue"):
        assert report[name] == getattr(jobs, name)(spark, source).count()
    assert report["sales_by_weekday"] <= 7 and report["ltv_revenue_relationship"] == 1


def test_distinct_sessions_approx_small_exact_large_close(spark):
    ids = spark.range(300_000).select(
        F.when(F.col("id") < 200, "A").otherwise("B").alias("country"),
        F.lit(None).cast("string").alias("device"),
        (F.col("id") % 150_000).cast("string").alias("user_id"),
        F.lit("1").alias("ga_session_id"),
    )
    found = {r["country"]: r for r in analytics.distinct_sessions_approx(ids).collect()}
    assert (found["A"]["exact_events"], found["A"]["approx_sessions"]) == (200, 200)
    assert abs(found["B"]["approx_sessions"] - 150_000) < 0.04 * 150_000
