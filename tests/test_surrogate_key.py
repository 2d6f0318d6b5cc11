"""Dense numbering across many buckets equals a brute-force sort."""

import random

from pyspark.sql import functions as F

from starmart.operators.constraints import BUCKET_COLUMN, add_surrogate_key, order_buckets


def _check(spark, values, **kw):
    df = spark.createDataFrame([(v, f"r{v}") for v in values], "k long, payload string").repartition(7)
    out = add_surrogate_key(df, "n", "k", start=kw.pop("start", 1), **kw)
    got = sorted((r["k"], r["n"]) for r in out.collect())
    return got


def test_crowded_values_match_sort(spark):
    rng = random.Random(7)
    # Sparse values with a dense cluster holding a third of the rows.
    values = rng.sample(range(10**12), 2000) + list(range(5_000_000, 5_001_000))
    got = _check(spark, values, rows_per_bucket=150)
    expected = [(v, i + 1) for i, v in enumerate(sorted(values))]
    assert got == expected


def test_crowded_ranges_are_cut_again(spark):
    values = [*range(10**15, 10**15 + 1500), *range(0, 10**12, 10**10), -(10**17), 10**17]
    df = spark.createDataFrame([(v,) for v in values], "k long")
    sizes = [r["count"] for r in order_buckets(df, "k", rows_per_bucket=200).groupBy(BUCKET_COLUMN).count().collect()]
    assert sum(sizes) == len(values) and max(sizes) <= 200 and len(sizes) < 20


def test_each_task_numbers_one_range(spark):
    rows = spark.range(0, 9000, 3, 4).withColumnRenamed("id", "k")
    numbered = add_surrogate_key(rows, "n", "k", rows_per_bucket=300)
    per_task = [r["count"] for r in numbered.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(per_task) == 3000 and max(per_task) <= 300


def test_dense_buckets_and_start(spark):
    values = [v for v in range(1, 3000) if v % 7]
    got = _check(spark, values, rows_per_bucket=100, dense_order=True, start=501)
    assert got == [(v, i + 501) for i, v in enumerate(sorted(values))]


def test_empty_input(spark):
    df = spark.createDataFrame([], "k long")
    assert add_surrogate_key(df, "n", "k").count() == 0


def test_negative_and_huge_values(spark):
    values = [-(2**62), -5, 0, 3, 2**62, 2**63 - 1]
    got = _check(spark, values, rows_per_bucket=2)
    assert [n for _, n in got] == [1, 2, 3, 4, 5, 6]


def test_late_arrivals_across_buckets_match_brute_force(spark):
    import datetime as dt

    from starmart.operators.quality import late_arrivals

    rng = random.Random(11)
    base = dt.datetime(2020, 11, 1)
    rows, t = [], 0
    for i in range(1500):
        t += rng.randrange(0, 600)
        late = rng.random() < 0.05
        when = None if rng.random() < 0.02 else base + dt.timedelta(seconds=t - (rng.randrange(3600, 90000) if late else 0))
        rows.append((i * 2 + 1, when))
    df = spark.createDataFrame(rows, "load_seq long, date timestamp_ntz").repartition(5)
    got = sorted((r["load_seq"], r["hours_late"]) for r in late_arrivals(df, rows_per_bucket=60).collect())
    expected, newest = [], None
    for seq, when in rows:
        if when is not None and newest is not None and (newest - when).total_seconds() >= 3600:
            expected.append((seq, (newest - when).total_seconds() / 3600.0))
        if when is not None and (newest is None or when > newest):
            newest = when
    assert got == expected
