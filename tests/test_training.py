"""Model inputs, encodings, fits, saved models and the training jobs, with few and shallow trees."""

import datetime as dt
import json
import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from bankwright.operators import registry as R
from bankwright.operators import training as TR
from bankwright.plans import training as jobs
from bankwright.sources import snapshots

SMALL = TR.TreeSettings(trees=5, rounds=4, forest_depth=6, step=0.5)
NOW = dt.datetime(2026, 7, 1, 12, 30, tzinfo=dt.timezone.utc)


def test_payload_keys_flatten_with_kinds(spark):
    rows = [
        ("p1", '{"ratio": 0.5, "flag": true, "kind": "AMC_8", "gap": null, "count": 3, "text_one": "1"}'),
        ("p2", '{"ratio": 2, "flag": false, "kind": "AIME_I", "gap": null, "count": 0, "text_one": "2"}'),
        ("p3", "[1, 2]"),
    ]
    df = spark.createDataFrame(rows, "problem_id string, features_json string")
    profile = {r.key: (r.kind, r.model_input) for r in TR.feature_key_profile(df).collect()}
    assert profile == {
        "ratio": ("numeric", True), "flag": ("boolean", True), "kind": ("text", False),
        "gap": ("null", False), "count": ("numeric", True), "text_one": ("text", False),
    }
    keys = TR.input_keys(df)
    assert keys == ["count", "flag", "ratio"]
    flat = {r.problem_id: r for r in TR.flatten_payload(df, keys).collect()}
    assert (flat["p1"].feature__ratio, flat["p1"].feature__flag, flat["p1"].feature__count) == (0.5, 1.0, 3.0)
    assert (flat["p2"].feature__ratio, flat["p2"].feature__flag) == (2.0, 0.0)
    assert flat["p3"].feature__ratio is None


def encoded(encoder, frame):
    return [r.features.toArray().tolist() for r in encoder.transform(frame).select("features").collect()]


def test_encoder_fills_gaps_and_ignores_unseen_categories(spark):
    schema = "`x.y` double, empty double, t string"
    nan = float("nan")
    train = spark.createDataFrame([(1.0, None, "b'"), (2.0, None, "a\\"), (3.0, nan, "b'"), (10.0, None, "a\\"), (None, None, None)], schema)
    inputs = TR.Inputs(("x.y", "empty"), ("t",))
    assert TR.fill_values(train, inputs) == ({"x.y": 2.5}, {"t": "a\\"})
    encoder = TR.fit_encoder(train, inputs)
    assert encoded(encoder, train) == [[1, 0, 1], [2, 1, 0], [3, 0, 1], [10, 1, 0], [2.5, 1, 0]]
    assert encoded(encoder, spark.createDataFrame([(nan, 1.0, "c"), (7.0, 1.0, None)], schema)) == [[2.5, 0, 0], [7, 1, 0]]


def test_training_rows_are_dealt_evenly(spark):
    """Made-up rows, whose train rows all lie in the first of four partitions."""
    rows = spark.range(0, 24_000, 1, 4).selectExpr("CAST(id AS DOUBLE) AS x", "CAST(id AS DOUBLE) AS label", "IF(id < 6000, 'train', 'test') AS split_name")
    spread = TR._encoded(TR.fit_encoder(rows, TR.Inputs(("x",), ())), rows)
    found = spread.groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.count_if(F.col("split_name") == "train").alias("train")).collect()
    assert len(found) > 1 and sum(r.rows for r in found) == 24_000
    assert max(r.rows for r in found) < 1.1 * min(r.rows for r in found)
    assert max(r.train for r in found) < 1.1 * min(r.train for r in found)


def test_forest_keeps_the_nodes_of_its_rows(spark):
    rows = spark.range(8).selectExpr("CAST(id AS DOUBLE) AS x", "CAST(id AS DOUBLE) AS label")
    encoded = TR.fit_encoder(rows, TR.Inputs(("x",), ())).transform(rows)
    assert TR.fit_regressor("random_forest", encoded, SMALL).getCacheNodeIds()


def test_large_forests_are_fitted_in_parts(spark, scratch_dir):
    """Made-up rows, more than one partition takes.  The parts have all trees and none twice, and predict their mean."""
    rows = spark.range(0, 12_000, 1, 4).selectExpr("CAST(id % 97 AS DOUBLE) AS x", "CAST(id % 97 AS DOUBLE) AS label", "'train' AS split_name")
    frame = TR._encoded(TR.fit_encoder(rows, TR.Inputs(("x",), ())), rows).persist()
    model = TR.fit_regressor("random_forest", frame, SMALL)
    parts = model.stages[:-1]
    assert len(parts) == min(5, spark.sparkContext.defaultParallelism // 2) > 1
    assert sum(p.getNumTrees for p in parts) == 5 and len({t.toDebugString.split("\n", 1)[1] for p in parts for t in p.trees}) == 5
    model.save(os.path.join(scratch_dir, "forest"))
    for r in PipelineModel.load(os.path.join(scratch_dir, "forest")).transform(frame).limit(200).collect():
        assert r.prediction == pytest.approx(sum(t.predict(r.features) for p in parts for t in p.trees) / 5)


def test_snapshot_inputs_follow_the_payload_without_the_target(spark):
    """Made-up snapshot rows; lists come as JSON text, as from a CSV file."""
    rows = [
        ("p1", "train", 2010, 3.0, '["a", "b"]', '{"ratio": 0.5, "flag": true, "word": "x", "mixed": 1, "minutes": 4}'),
        ("p2", "test", 2024, None, "none", '{"ratio": 2, "flag": null, "word": "1", "mixed": "1"}'),
        ("p3", "train", 2011, 0.0, None, "[1]"),
    ]
    df = spark.createDataFrame(rows, "problem_id string, split_name string, year int, minutes double, techniques string, features_json string")
    frame, inputs = TR.snapshot_frame(df, "minutes")
    assert inputs == TR.Inputs(("year", "techniques_count", "feature__flag", "feature__ratio"), ())
    got = {r.problem_id: tuple(r)[1:] for r in frame.collect()}
    assert got == {
        "p1": ("train", 3.0, 2010.0, 2.0, 1.0, 0.5),
        "p2": ("test", None, 2024.0, 0.0, None, 2.0),
        "p3": ("train", 0.0, 2011.0, 0.0, None, None),
    }
    with pytest.raises(ValueError, match="lacks columns: minutes"):
        TR.snapshot_frame(df.drop("minutes"), "minutes")


def test_frames_that_cannot_be_trained_on(spark):
    df = spark.createDataFrame([("test", 1.0), ("train", None)], "split_name string, label double")
    with pytest.raises(ValueError, match="no labelled train rows"):
        TR.check_trainable(df)
    with pytest.raises(ValueError, match="no labelled rows"):
        TR.check_trainable(df.where("label is null"))


def test_comparison_and_registry(spark, sf_small):
    comparison = jobs.compare_models(spark, sf_small, settings=SMALL, now=NOW)
    rows = {(r.model, r.split_name): r for r in comparison.collect()}
    assert {m for m, _ in rows} == set(TR.MODEL_ORDER)
    by_rmse = min(TR.MODEL_ORDER, key=lambda m: rows[m, "validation"].rmse)
    assert {m for (m, _), r in rows.items() if r.selected} == {by_rmse}
    assert rows[by_rmse, "validation"].rmse <= rows["dummy_median", "validation"].rmse


def test_forest_and_boosting_beat_the_median(spark, sf_small):
    frame = jobs._frame(spark, sf_small).cache()
    labels = {r.problem_id: r for r in frame.where("label is not null").collect()}
    train = [r.label for r in labels.values() if r.split_name == "train"]
    median = sorted(train)[len(train) // 2]
    for name in ("random_forest", "gradient_boosting"):
        found = {r.problem_id: r.prediction for r in TR.predict(TR.fit_model(frame, name, settings=SMALL), frame).collect()}
        assert len(found) == frame.count()
        error = sum((found[i] - r.label) ** 2 for i, r in labels.items() if r.split_name == "train")
        assert error < sum((median - x) ** 2 for x in train) / 2
        if name == "random_forest":
            assert min(train) <= min(found.values()) and max(found.values()) <= max(train)


def test_difficulty_job(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "run")
    scores = jobs.train_difficulty_model(spark, sf_small, settings=SMALL, out_dir=out, now=NOW).collect()
    frame = jobs._frame(spark, sf_small)
    assert len(scores) == frame.count()
    run_name = scores[0].run_name
    assert run_name.endswith("_baseline_v1_20260701T123000Z") and {r.run_name for r in scores} == {run_name}
    # The saved model takes raw rows and predicts the same.
    model, facts = TR.load_model(spark, out)
    again = {r.problem_id: r.prediction for r in TR.predict(model, frame).collect()}
    assert again == {r.problem_id: r.predicted_difficulty for r in scores}
    assert facts["numeric"] == list(TR.NUMERIC_INPUTS) and facts["model"] == run_name.split("_baseline")[0]
    # Fill values and categories come from all labelled rows, holdout included.
    labelled = frame.where("label is not null")
    topics = {r[0] for r in labelled.select("contest_type").distinct().collect()}
    assert set(model.stages[1].labelsArray[0]) == topics
    registry = spark.read.parquet(os.path.join(out, "model_registry"))
    before = spark.read.parquet(f"{sf_small}/model_registry.parquet").count()
    assert registry.count() == before + 1
    run = registry.where(F.col("run_name") == run_name).first()
    metrics = json.loads(run.metrics_json)
    assert set(metrics["models"]) == set(TR.MODEL_ORDER)
    assert json.loads(run.params_json)["numeric_columns"] == list(TR.NUMERIC_INPUTS)
    best = R.best_stored_run(registry.where(F.col("run_name") == run_name)).first()
    assert best.validation_rmse == metrics["validation"]["rmse"]
    kept = spark.read.parquet(os.path.join(out, "model_scores"))
    assert kept.count() == spark.read.parquet(f"{sf_small}/model_scores.parquet").count() + len(scores)


def test_stored_predictions_of_a_run_are_replaced(spark):
    schema = "run_name string, problem_id string, predicted_solve_rate double, predicted_difficulty double, created_at timestamp"
    old = spark.createDataFrame([("r", "a", 0.1, 1.0, NOW), ("r", "b", 0.2, 2.0, NOW), ("s", "a", 0.3, 3.0, NOW), ("s", "a", 0.3, 3.0, NOW)], schema)
    new = spark.createDataFrame([("a", 9.0, 0.9)], "problem_id string, predicted_difficulty double, predicted_solve_rate double")
    once = R.with_run_scores(old, new, "r", NOW)
    want = [("r", "a", 0.9), ("r", "b", 0.2), ("s", "a", 0.3), ("s", "a", 0.3)]
    assert sorted(tuple(r)[:3] for r in once.collect()) == want
    assert sorted(tuple(r)[:3] for r in R.with_run_scores(once, new, "r", NOW).collect()) == want


def test_snapshot_without_manifest(spark, scratch_dir):
    path = os.path.join(scratch_dir, "plain.parquet")
    spark.createDataFrame([("a", "train", 1.0)], "problem_id string, split_name string, y double").write.parquet(path)
    assert snapshots.read_manifest(spark, path) == {}
    assert snapshots.split_version({}) == "train_end_year=unknown;validation_years=;test_years="
    assert snapshots.read_snapshot(spark, path).count() == 1


def test_new_problems_are_rated_one_by_one(spark, sf_small):
    rated = jobs.score_new_problems(spark, sf_small, settings=SMALL, now=NOW).collect()
    bank = {r[0] for r in spark.read.parquet(f"{sf_small}/bank_problems.parquet").select("problem_id").collect()}
    assert rated and len({r.problem_id for r in rated}) == len(rated)
    assert not bank & {r.problem_id for r in rated}
    assert all(0 <= r.predicted_solve_rate <= 1 for r in rated)
