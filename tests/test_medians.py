"""Medians found by narrowing equal those of sorting all values."""

import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from bankwright.operators import medians


@pytest.mark.parametrize("sorted_values,cells", [(10_000, 64), (20, 4), (0, 2)])
def test_skewed_values(spark, monkeypatch, sorted_values, cells):
    """Made-up values: one that fills half of an input, wide ranges, two middle values, and few or no values."""
    monkeypatch.setattr(medians, "SORTED_VALUES", sorted_values)
    monkeypatch.setattr(medians, "CELLS", cells)
    rng = random.Random(sorted_values)
    inputs = {
        "hot": [7.0] * 600 + [rng.random() * 20 for _ in range(601)],
        "wide": [rng.choice([-1, 1]) * 10.0 ** rng.randrange(-200, 200) for _ in range(500)],
        "even": [1.0] * 250 + [2.0] * 250,
        "few": [3.0, -1.0],
        "one": [5.5],
        "none": [None, float("nan")],
    }
    rows = [(k, v) for k, vs in inputs.items() for v in [*vs, None]]
    df = spark.createDataFrame(rows, "name string, value double").repartition(5)
    assert medians.exact_medians(df) == {k: (median(v), len(v)) for k, v in inputs.items() if k != "none"}
    assert medians.exact_medians(df.where("name = 'none'")) == {}


def test_columns_as_rows(spark):
    df = spark.createDataFrame([(1, True), (4, None)], "a int, b boolean")
    listed = medians.listed_values(df, {"a": F.col("a"), "b": F.col("b").cast("int")})
    assert medians.exact_medians(listed) == {"a": (2.5, 2), "b": (1.0, 1)}
