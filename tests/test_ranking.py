"""Whole-frame numbering: dense, in order, and spread when one leading value dominates."""

import random

from pyspark.sql import functions as F

from bankwright.operators.common import ranked


def _key(row, order):
    out = []
    for col, ascending in order:
        v = row[col]
        if ascending:
            out.append((v is not None, v if v is not None else 0))
        else:
            # Descending with NULLs last: negate numbers, NULLs after every value.
            out.append((v is None, -v if v is not None else 0))
    return tuple(out)


def test_positions_follow_the_order_under_a_hot_leading_value(spark):
    rng = random.Random(3)
    # A third of the rows share year 2020; some years and numbers are NULL.
    rows = []
    for i in range(3000):
        year = 2020 if i % 3 == 0 else rng.choice([2001, 2005, 2010, None])
        rows.append((f"p{i:05d}", year, rng.choice([1, 2, 3, None])))
    df = spark.createDataFrame(rows, "id string, year int, number int").repartition(5)
    order = [("year", False), ("number", True), ("id", True)]
    got = ranked(df, order).select("id", "year", "number", "position").collect()
    assert sorted(r["position"] for r in got) == list(range(1, len(rows) + 1))
    by_position = [r.asDict() for r in sorted(got, key=lambda r: r["position"])]
    expected = sorted((dict(id=i, year=y, number=n) for i, y, n in rows), key=lambda r: _key(r, order))
    assert [r["id"] for r in by_position] == [r["id"] for r in expected]


def test_hot_value_spreads_over_ranges(spark):
    df = spark.createDataFrame([(f"p{i:05d}", 2020) for i in range(4000)], "id string, year int")
    spread = df.repartitionByRange(8, "year", "id").groupBy(F.spark_partition_id().alias("r")).count()
    assert spread.count() > 1
    out = ranked(df, [("year", True), ("id", True)]).orderBy("position").select("id").collect()
    assert [r["id"] for r in out] == [f"p{i:05d}" for i in range(4000)]


def test_empty_frame(spark):
    df = spark.createDataFrame([], "id string")
    assert ranked(df, [("id", True)]).count() == 0
