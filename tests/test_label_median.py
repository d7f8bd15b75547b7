"""The approximate median per contest type stays within its rank tolerance."""

import random

import pytest

from bankwright.operators import labels as L
from bankwright.plans import labels as PL


def _check(result_rows, values_by_type):
    got = {r["contest_type"]: (r["n"], r["approx_median"]) for r in result_rows}
    assert set(got) == set(values_by_type)
    for kind, values in values_by_type.items():
        ordered = sorted(values)
        n, approx = got[kind]
        assert n == len(ordered)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == approx]
        assert ranks, (kind, approx)
        # Ranks are whole numbers: for odd n the exact median itself sits half a rank from n / 2.
        assert min(abs(r - n / 2) for r in ranks) <= 0.01 * n + 0.5, (kind, approx)


@pytest.mark.parametrize("tables", ["sf_small", "sf_mid", "odd_dir"])
def test_median_rank_within_tolerance_on_tables(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    rows = PL.approx_label_median(spark, tables_dir).collect()
    bank = spark.read.parquet(f"{tables_dir}/bank_problems.parquet").select("contest_type", L.DEFAULT_TARGET)
    values = {}
    for kind, v in bank.collect():
        if v is not None:
            values.setdefault(kind, []).append(v)
    _check(rows, values)


def test_median_on_a_skewed_group(spark):
    # One type holds most rows, with many repeats; another has a single row, a third only NULLs.
    rng = random.Random(7)
    data = [("big", float(rng.choice([1, 2, 2, 3, 5, 8]))) for _ in range(20000)]
    data += [("big", rng.uniform(0, 10)) for _ in range(5000)]
    data += [("one", 4.5), ("none", None), ("none", None), (None, 3.0), (None, 1.0)]
    df = spark.createDataFrame(data, f"contest_type string, {L.DEFAULT_TARGET} double").repartition(8)
    values = {}
    for kind, v in data:
        if v is not None:
            values.setdefault(kind, []).append(v)
    _check(L.approx_label_median(df).collect(), values)
