"""How crowded regions of the near-duplicate search are dealt to tasks; the groups are made up."""

import itertools

from pyspark.sql import functions as F

from starmart.llm import near_dedup


def test_joined_copies_cost_one_row_each(spark):
    n = 100_000
    placed = spark.range(n + 1).select(F.lit(7).cast("long").alias("root"), F.col("id").alias("doc_id"), F.when(F.col("id") == n, n).otherwise(0).cast("long").alias("component"))
    assert near_dedup.cells_of_regions(placed).count() <= n + 2 + n // near_dedup.BLOCK


def test_documents_of_different_components_meet_once(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 4)
    sizes = {1: [3], 2: [1, 1], 3: [1, 1, 1], 4: [9, 1, 1], 5: [6, 6, 5], 6: [1] * 11, 7: [2, 1]}
    rows, ids = [], itertools.count()
    for root, components in sizes.items():
        for n in components:
            first = next(ids)
            rows += [(root, d, first) for d in (first, *itertools.islice(ids, n - 1))]
    cells = {}
    for r in near_dedup.cells_of_regions(spark.createDataFrame(rows, "root long, doc_id long, component long")).collect():
        cells.setdefault((r.root, r.low, r.high), []).append(r)
    met = [
        (root, *sorted((a.doc_id, b.doc_id)))
        for (root, low, high), docs in cells.items()
        for a, b in itertools.combinations(docs, 2)
        if a.component != b.component and (a.part != b.part or low == high)
    ]
    expected = {(r, *sorted((a, b))) for (r, a, x), (s, b, y) in itertools.combinations(rows, 2) if r == s and x != y and r not in (1, 2)}
    assert len(met) == len(set(met)) and set(met) == expected
