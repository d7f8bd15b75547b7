"""Snapshot export and model training jobs."""

from __future__ import annotations

import datetime as dt
import json
import os
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numeric as N
from ..functions import splits as S
from ..operators import features as FT
from ..operators import labels as L
from ..operators import merge as M
from ..operators import registry as R
from ..operators import training as TR
from ..session import scratch_path
from ..sources import snapshots as SN
from ..sources.tables import Tables
from .ingest import newest_records

SPLIT_VERSION = S.split_version(S.DEFAULT_TRAIN_END_YEAR, S.DEFAULT_VALIDATION_YEARS, S.DEFAULT_TEST_YEARS)
DEFAULT_SETTINGS = TR.TreeSettings()


def _snapshot(spark: SparkSession, tables_dir: str, feature_version: str = FT.DEFAULT_FEATURE_VERSION) -> DataFrame:
    t = Tables(spark, tables_dir)
    stamp = t.bank_problems.agg(F.max("updated_at")).first()[0]
    stored = FT.stored_feature_table(FT.feature_rows(t.bank_problems, t.bank_contests, feature_version), stamp)
    scores = t.model_scores
    newest_run = scores.agg(F.max_by("run_name", F.struct("created_at", "run_name"))).first()[0]
    predictions = None
    if newest_run is not None:
        predictions = R.latest_scores(scores, newest_run).select(
            "problem_id", N.nan_to_null("predicted_solve_rate").alias("predicted_solve_rate"),
            N.nan_to_null("predicted_difficulty").alias("predicted_difficulty"),
        )
    return FT.training_snapshot(t.bank_problems, stored, feature_version, predictions)


def write_training_snapshot(
    spark: SparkSession, tables_dir: str, root: str | None = None, feature_version: str = FT.DEFAULT_FEATURE_VERSION, now: dt.datetime | None = None
) -> str:
    """Freeze the bank with its features under a time-stamped name; returns the snapshot's path."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return SN.write_snapshot(_snapshot(spark, tables_dir, feature_version), root or scratch_path(spark, "snapshots"), feature_version, now)


def training_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 21-column snapshot, written as Parquet and read back by its manifest."""
    return SN.read_snapshot(spark, write_training_snapshot(spark, tables_dir)).select(*FT.SNAPSHOT_COLUMNS)


def feature_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload keys of the baseline feature version with their kind and model use."""
    t = Tables(spark, tables_dir)
    rows = FT.feature_rows(t.bank_problems, t.bank_contests)
    return TR.feature_key_profile(rows)


def training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A snapshot as model inputs: numbers, flags, list lengths and one column per numeric payload key."""
    return TR.snapshot_frame(_snapshot(spark, tables_dir))[0]


def _frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return TR.model_frame(t.bank_problems, t.bank_contests)


def one_hot_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contest type and primary topic as indicators over labelled train categories."""
    frame = _frame(spark, tables_dir)
    train = frame.where(F.col("label").isNotNull() & (F.col("split_name") == "train"))
    return TR.one_hot(frame, train)


def _registered(
    spark: SparkSession, tables_dir: str, comparison: DataFrame, inputs: TR.Inputs, out_dir: str, now: dt.datetime, settings: TR.TreeSettings,
    target: str = L.DEFAULT_TARGET, feature_version: str = FT.DEFAULT_FEATURE_VERSION, split_version: str = SPLIT_VERSION,
    snapshot_path: str | None = None, artifact_path: str | None = None,
) -> tuple[str, DataFrame]:
    """Name the run and merge it, with every candidate's metrics, into the registry written to ``out_dir``; returns both."""
    metrics = TR.stored_metrics(comparison)
    model = metrics["selected_model"]
    run_name = f"{model}_{feature_version}_{now.strftime(SN.STAMP)}"
    params = {"numeric_columns": inputs.numeric, "categorical_columns": inputs.categorical, **asdict(settings)}
    row = (run_name, model, target, feature_version, split_version, json.dumps(params), json.dumps(metrics), snapshot_path, artifact_path)
    run = spark.createDataFrame(
        [row],
        "run_name string, model_family string, target_column string, feature_version string, split_version string, "
        "params_json string, metrics_json string, training_snapshot_path string, artifact_path string",
    )
    path = os.path.join(out_dir, "model_registry")
    M.upsert(Tables(spark, tables_dir).model_registry, run, ["run_name"], now).drop("created").write.parquet(path)
    return run_name, spark.read.parquet(path)


def compare_models(
    spark: SparkSession, tables_dir: str, settings: TR.TreeSettings = DEFAULT_SETTINGS, out_dir: str | None = None, now: dt.datetime | None = None
) -> DataFrame:
    """Each candidate's error on train, the selection split and test, and the selected one; also recorded in the registry."""
    comparison = TR.compare_models(_frame(spark, tables_dir), settings=settings)
    now = now or dt.datetime.now(dt.timezone.utc)
    _registered(spark, tables_dir, comparison, TR.BANK_INPUTS, out_dir or scratch_path(spark, "model-comparison"), now, settings)
    return comparison


def random_forest_model(spark: SparkSession, tables_dir: str, settings: TR.TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Random-forest predictions for every problem, fitted on labelled train rows."""
    frame = _frame(spark, tables_dir)
    return TR.predict(TR.fit_model(frame, "random_forest", settings=settings), frame)


def gradient_boosting_model(spark: SparkSession, tables_dir: str, settings: TR.TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Gradient-boosting predictions for every problem, fitted on labelled train rows."""
    frame = _frame(spark, tables_dir)
    return TR.predict(TR.fit_model(frame, "gradient_boosting", settings=settings), frame)


def refit_best(spark: SparkSession, tables_dir: str, settings: TR.TreeSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Refit the selected model on all labelled rows and save it; one row describing the saved model."""
    frame = _frame(spark, tables_dir)
    name = TR.stored_metrics(TR.compare_models(frame, settings=settings))["selected_model"]
    path = scratch_path(spark, f"model-{name}")
    TR.save_model(spark, TR.fit_model(frame, name, fit_on="all", settings=settings), name, L.DEFAULT_TARGET, TR.BANK_INPUTS, path)
    labelled = frame.where(F.col("label").isNotNull()).count()
    return spark.createDataFrame([(name, path, labelled)], "model string, artifact_path string, trained_rows bigint")


def _converted(predicted: DataFrame, target: str, labels: DataFrame) -> DataFrame:
    """Raw predictions as difficulty and solve rate; a target that is neither has the rate 0.0."""
    lo, span = R.label_range(labels, "label").select("min_label", "span").first()
    raw = F.col("prediction")
    difficulty, rate = R.convert_prediction_columns(F.lit(target), raw, raw, F.lit(lo), F.lit(span))
    return predicted.select("problem_id", difficulty.alias("predicted_difficulty"), F.coalesce(rate, F.lit(0.0)).alias("predicted_solve_rate"))


def train_and_register(
    spark: SparkSession, tables_dir: str, frame: DataFrame, inputs: TR.Inputs, *, target: str = L.DEFAULT_TARGET,
    feature_version: str = FT.DEFAULT_FEATURE_VERSION, split_version: str = SPLIT_VERSION, snapshot_path: str | None = None,
    settings: TR.TreeSettings = DEFAULT_SETTINGS, out_dir: str | None = None, now: dt.datetime | None = None,
) -> tuple[str, DataFrame, str]:
    """Compare the candidates, refit and save the winner, score every row, and store run and predictions.

    Returns (run name, the run's stored predictions, the folder written).  The
    folder, which must not exist, gets ``model``, ``inputs``,
    ``model_registry`` and ``model_scores``; the last two are the given tables
    with this run merged in.  Raises ValueError when there is nothing to train on.
    """
    # Every step below reads the frame, and a snapshot's payloads are slow to parse.
    frame = frame.persist()
    TR.check_trainable(frame)
    now = now or dt.datetime.now(dt.timezone.utc)
    out_dir = out_dir or scratch_path(spark, "trained-model")
    comparison = TR.compare_models(frame, inputs, settings=settings)
    run_name, _ = _registered(
        spark, tables_dir, comparison, inputs, out_dir, now, settings, target, feature_version, split_version, snapshot_path, out_dir
    )
    name = comparison.where("selected").first().model
    model = TR.fit_model(frame, name, inputs, fit_on="all", settings=settings)
    TR.save_model(spark, model, name, target, inputs, out_dir)
    predicted = _converted(TR.predict(model, frame), target, frame)
    path = os.path.join(out_dir, "model_scores")
    R.with_run_scores(Tables(spark, tables_dir).model_scores, predicted, run_name, now).write.partitionBy("run_name").parquet(path)
    frame.unpersist()
    return run_name, spark.read.parquet(path).where(F.col("run_name") == run_name), out_dir


def train_difficulty_model(
    spark: SparkSession, tables_dir: str, settings: TR.TreeSettings = DEFAULT_SETTINGS, out_dir: str | None = None, now: dt.datetime | None = None
) -> DataFrame:
    """The training job end to end; returns every problem's prediction under the new run name."""
    _, scores, _ = train_and_register(spark, tables_dir, _frame(spark, tables_dir), TR.BANK_INPUTS, settings=settings, out_dir=out_dir, now=now)
    return scores.select("problem_id", "predicted_difficulty", "predicted_solve_rate", "run_name")


def train_from_snapshot(
    spark: SparkSession, tables_dir: str, target: str = "estimated_solve_minutes", feature_version: str = FT.DEFAULT_FEATURE_VERSION,
    settings: TR.TreeSettings = DEFAULT_SETTINGS, snapshot_path: str | None = None, out_dir: str | None = None, now: dt.datetime | None = None,
) -> DataFrame:
    """Freeze the bank as a snapshot, train on the written files for ``target``, and return every row's prediction.

    With ``snapshot_path`` the snapshot there is used instead of a new one.
    The splits that the run stores come from the snapshot's manifest.
    """
    snapshot_path = snapshot_path or write_training_snapshot(spark, tables_dir, feature_version=feature_version, now=now)
    split_version = SN.split_version(SN.read_manifest(spark, snapshot_path))
    frame, inputs = TR.snapshot_frame(SN.read_snapshot(spark, snapshot_path), target)
    run_name, scores, _ = train_and_register(
        spark, tables_dir, frame, inputs, target=target, feature_version=feature_version, split_version=split_version,
        snapshot_path=snapshot_path, settings=settings, out_dir=out_dir, now=now,
    )
    rows = scores.drop("run_name").join(frame.select("problem_id", "split_name"), "problem_id")
    return rows.select(
        "problem_id", "split_name", "predicted_difficulty", "predicted_solve_rate",
        F.lit(split_version).alias("split_version"), F.lit(run_name).alias("run_name"),
    )


def score_new_problems(spark: SparkSession, tables_dir: str, settings: TR.TreeSettings = DEFAULT_SETTINGS, now: dt.datetime | None = None) -> DataFrame:
    """Train and save a model on the bank, load it again, and rate the crawled problems that the bank does not hold.

    A problem's inputs come from its newest accepted page and the contest
    catalog; it has no topics or techniques yet.
    """
    t = Tables(spark, tables_dir)
    frame = _frame(spark, tables_dir)
    run_name, _, path = train_and_register(spark, tables_dir, frame, TR.BANK_INPUTS, settings=settings, now=now)
    model, facts = TR.load_model(spark, path)
    new = newest_records(spark, tables_dir).join(t.bank_problems.select("problem_id"), "problem_id", "left_anti")
    untagged = F.lit(None).cast("array<string>")
    new = new.withColumns({"primary_topic": F.lit(None).cast("string"), "secondary_topics": untagged, "techniques": untagged})
    sizes = new.select("contest_key", "contest_type").distinct().join(t.contest_catalog, "contest_type").select("contest_key", F.col("problems").alias("num_problems"))
    rated = _converted(TR.predict(model, TR.model_frame(new, sizes)), facts["target_column"], frame)
    return rated.withColumn("run_name", F.lit(run_name))
