"""Histories and pairs on small invented rows with busy users and large sessions."""

import datetime as dt
import random
from collections import Counter

from starmart.operators import neighbours

START = dt.datetime(2021, 1, 1)


def test_neighbours_cross_ranges(spark, tmp_path):
    rows = [(k // 700, k, k * k % 97) for k in range(1000)]
    df = spark.createDataFrame(rows, "g int, k int, v int").repartition(4)
    neighbours.in_ranges(df, ["g", "k"]).write.parquet(str(tmp_path / "ranges"))
    ranged = spark.read.parquet(str(tmp_path / "ranges"))
    assert ranged.select(neighbours.RANGE).distinct().count() > 1
    kept = ranged.where("v % 3 = 0")
    both = neighbours.with_neighbour(neighbours.with_neighbour(kept, "b", ["g", "k"], ["v"]), "a", ["g", "k"], [], ahead=True)
    left = [r for r in rows if r[2] % 3 == 0]
    expected = {(k, left[i - 1] if i else None, left[i + 1][:2] if i + 1 < len(left) else None) for i, (_, k, _) in enumerate(left)}
    assert {(r.k, r.b and tuple(r.b), r.a and tuple(r.a)) for r in both.collect()} == expected
