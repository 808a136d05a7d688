"""Exact quantiles against Spark's own percentile, which holds all distinct values."""

from __future__ import annotations

import math
import random

from reelkit.operators.quantiles import exact_quantiles

PROBABILITIES = [0.0, 0.1, 0.25, 0.5, 0.77, 1.0]


def test_quantiles_equal_percentile(spark):
    r = random.Random(2)
    inf, nan = float("inf"), float("nan")
    columns = {
        "spread": [r.choice([-1, 1]) * 10 ** r.uniform(-300, 300) for _ in range(3000)],
        "hot": [7.0 if i % 3 else r.random() for i in range(3000)],
        "close": [1 + i * 2 ** -52 for i in range(3000)],
        "odd": [r.choice([None, nan, inf, -inf, 0.0, -0.0, 1.5, 5e-324, 1.7e308, -1.7e308]) for _ in range(3000)],
        "same": [4.0] * 3000, "none": [None] * 3000, "single": [2.5] + [None] * 2999,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    found = exact_quantiles(df, list(columns), PROBABILITIES)
    wanted = df.selectExpr(*[f"percentile({c}, array({', '.join(f'{p}D' for p in PROBABILITIES)})) AS {c}" for c in columns]).first()
    for column, values in zip(columns, found):
        expected = wanted[column] or [None] * len(PROBABILITIES)
        assert [str(v) if v is not None and math.isnan(v) else v for v in values] == [str(v) if v is not None and math.isnan(v) else v for v in expected], column


def test_empty_table_has_no_quantiles(spark):
    assert exact_quantiles(spark.createDataFrame([], "v double"), ["v", "v + 1"], [0.5]) == [[None], [None]]
