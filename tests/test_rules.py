"""Naming, split, conversion and merge rules on small frames built here."""

import datetime as dt

from pyspark.sql import functions as F

from bankwright.functions import keys as K
from bankwright.functions import numeric as N
from bankwright.functions import splits as S
from bankwright.functions import text as T
from bankwright.operators import merge as M
from bankwright.operators import registry as R


def test_contest_keys_fall_2021_and_regular(spark):
    df = spark.createDataFrame([(2021, "AMC_10A", 5), (2023, "AMC_10A", 7), (2021, "AIME_I", 2)], "y int, t string, n int")
    rows = df.select(
        K.contest_key("y", "t").alias("ck"), K.contest_variant("y", "t").alias("v"),
        K.problem_key(K.contest_key("y", "t"), "n").alias("pk"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        ("2021_Fall_AMC_10A", "FALL", "2021_Fall_AMC_10A_P5"),
        ("2023_AMC_10A", None, "2023_AMC_10A_P7"),
        ("2021_AIME_I", None, "2021_AIME_I_P2"),
    ]


def test_url_round_trip(spark):
    df = spark.createDataFrame([("2021_Fall_AMC_12B", 15)], "ck string, n int")
    row = df.select(K.problem_url("ck", "n").alias("u")).select(
        "u", K.url_problem_key("u").alias("pk"), K.url_problem_number("u").alias("n")
    ).first()
    assert row.u.endswith("/index.php/2021_Fall_AMC_12B_Problems/Problem_15")
    assert (row.pk, row.n) == ("2021_Fall_AMC_12B_P15", 15)


def test_split_years(spark):
    df = spark.createDataFrame([(2020,), (2021,), (2023,), (2025,), (2022,), (2024,), (1999,)], "year int")
    got = [r[0] for r in df.select(S.assign_split("year")).collect()]
    assert got == ["train", "validation", "test", "holdout", "validation", "test", "train"]


def test_difficulty_targets_convert_to_rates(spark):
    df = spark.createDataFrame([(1.0,), (4.0,), (7.0,)], "d double")
    diff, rate = R.convert_prediction_columns(F.lit("difficulty_estimate"), F.col("d"), F.lit(None), F.lit(1.0), F.lit(6.0))
    assert [r[0] for r in df.select(rate).collect()] == [1.0, 0.5, 0.0]


def test_rate_targets_clip_and_keep_missing(spark):
    df = spark.createDataFrame([(1.2,), (-0.5,), (0.25,), (None,), (float("nan"),)], "r double")
    diff, rate = R.convert_prediction_columns(F.lit("solve_rate"), F.lit(None), F.col("r"), F.lit(0.0), F.lit(1.0))
    got = [tuple(x) for x in df.select(diff, rate).collect()]
    assert got == [(0.0, 1.0), (1.0, 0.0), (0.75, 0.25), (None, None), (None, None)]


def test_upsert_twice_leaves_one_updated_row(spark):
    target = spark.createDataFrame(
        [], "problem_id string, problem_text string, primary_topic string, created_at timestamp, updated_at timestamp"
    )
    t1, t2 = dt.datetime(2025, 1, 1), dt.datetime(2025, 2, 1)
    batch = spark.createDataFrame([("2023_AMC_10A_P1", "first text")], "problem_id string, problem_text string")
    once = M.upsert(target, batch, ["problem_id"], t1).drop("created")
    assert once.first().created_at == t1
    batch2 = spark.createDataFrame([("2023_AMC_10A_P1", "new text")], "problem_id string, problem_text string")
    twice = M.upsert(once, batch2, ["problem_id"], t2).collect()
    assert len(twice) == 1
    row = twice[0]
    assert (row.problem_text, row.created, row.created_at, row.updated_at) == ("new text", False, t1, t2)


def test_upsert_keeps_unsupplied_columns_and_is_idempotent(spark):
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    target = spark.createDataFrame(
        [("k1", "a", "geometry", t0, t0)],
        "problem_id string, problem_text string, primary_topic string, created_at timestamp, updated_at timestamp",
    )
    batch = spark.createDataFrame([("k1", "a"), ("k2", "b")], "problem_id string, problem_text string")
    merged = M.upsert(target, batch, ["problem_id"], t1)
    rows = {r.problem_id: r for r in merged.collect()}
    assert rows["k1"].primary_topic == "geometry" and rows["k1"].updated_at == t0 and not rows["k1"].created
    assert rows["k2"].created and rows["k2"].created_at == t1
    again = M.upsert(merged.drop("created"), batch, ["problem_id"], t1).drop("created")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.drop("created").collect()))


def test_text_counts_follow_python(spark):
    texts = ["", None, "Dr. Smith met Mr. Jones.  Then 3.5 apples!", "a b c\x1cd", "no end"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(T.word_count("t"), T.char_count("t"), T.sentence_count("t")).collect()
    for t, row in zip(texts, got):
        words = len(t.split()) if t else 0
        chars = len(t) if t else 0
        assert (row[0], row[1]) == (words, chars)
    assert [r[2] for r in got] == [0, 0, 3, 0, 0]


def test_exact_round_matches_python(spark):
    values = [2.675, 0.125, 1.0005, 0.30000000000000004, 5.5555, 123.45675]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(N.exact_round("x", 4)).collect()]
    assert got == [round(v, 4) for v in values]
