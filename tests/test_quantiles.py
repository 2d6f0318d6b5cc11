"""Exact quantiles equal numpy's on invented values that span many ranges."""

import random
from decimal import Decimal

import numpy as np

from starmart.operators.quantiles import exact_quantiles


def test_quantiles_match_numpy(spark):
    pick = random.Random(5)
    groups = {
        "zeros": [0] * 900 + [pick.randrange(10**9) for _ in range(150)],
        None: [pick.randrange(-(10**9), 10**9) for _ in range(801)],
        "one": [1234567],
        "two": [-1, 99],
        "equal": [12010] * 4,
    }
    rows = [(g, Decimal(v) / 100) for g, values in groups.items() for v in values] + [("zeros", None), ("empty", None)]
    df = spark.createDataFrame(rows, "name string, ltv decimal(10,2)").repartition(5)
    fractions = [0.9, 0.0, 0.25, 0.5, 1.0]
    found = {r[0]: r[1] for r in exact_quantiles(df, "name", "ltv", fractions).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert np.allclose(found[g], np.quantile(np.array(values) / 100, fractions), rtol=1e-12), g
    assert found["equal"] == [120.1] * 5
