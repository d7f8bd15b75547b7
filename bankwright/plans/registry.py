"""Model registry and stored-prediction jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import registry as R
from ..sources.tables import Tables


def latest_model_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default run for paper assembly: the most recently created one."""
    return R.latest_model_run(Tables(spark, tables_dir).model_registry)


def list_model_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered runs, newest first."""
    return R.list_model_runs(Tables(spark, tables_dir).model_registry)


def best_stored_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest stored validation RMSE per feature version and target."""
    return R.best_stored_run(Tables(spark, tables_dir).model_registry)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest training snapshot path per feature version."""
    return R.latest_snapshot(Tables(spark, tables_dir).model_registry)


def convert_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored raw predictions as difficulty and solve rate by each run's target."""
    t = Tables(spark, tables_dir)
    return R.convert_predictions(t.model_scores, t.model_registry, t.bank_problems)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of each stored run's difficulty predictions per split."""
    t = Tables(spark, tables_dir)
    return R.regression_metrics(t.model_scores, t.bank_problems)


def upsert_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored predictions: known runs and problems, last write wins."""
    t = Tables(spark, tables_dir)
    return R.stored_predictions(t.model_scores, t.bank_problems, t.model_registry).drop("created_at")


def store_predictions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stored predictions partitioned by run; returns processed, stored and dropped counts.

    Dropped rows name a problem or run that is not registered; superseded rows
    are earlier writes of a (run, problem) that a later one replaced.
    """
    import os

    from ..session import scratch_path

    t = Tables(spark, tables_dir)
    stored = R.stored_predictions(t.model_scores, t.bank_problems, t.model_registry)
    path = os.path.join(out_dir or scratch_path(spark, "predictions"), "problem_predictions")
    stored.write.partitionBy("run_name").parquet(path)
    kept = spark.read.parquet(path).count()
    known = t.model_scores.join(t.bank_problems.select("problem_id"), "problem_id", "left_semi").join(
        t.model_registry.select("run_name"), "run_name", "left_semi"
    ).count()
    processed = t.model_scores.count()
    return spark.createDataFrame(
        [(path, processed, kept, processed - known, known - kept)],
        "path string, processed bigint, stored bigint, dropped bigint, superseded bigint",
    )


def snapshot_with_predictions(spark: SparkSession, tables_dir: str, run_name: str | None = None) -> DataFrame:
    """Every bank problem with one run's prediction (default: the latest registered run)."""
    t = Tables(spark, tables_dir)
    scores = t.model_scores
    if run_name is None:
        run = R.latest_model_run(t.model_registry).select("run_name")
        scores = scores.join(run, "run_name", "left_semi")
    else:
        scores = scores.where(F.col("run_name") == F.lit(run_name))
    return R.snapshot_with_predictions(t.bank_problems, scores, run_name=None)


def target_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Range of the training label over all rows."""
    return R.label_range(Tables(spark, tables_dir).bank_problems)


# Reference SQL (DuckDB dialect) for the jobs above.

LATEST_MODEL_RUN_SQL = """
SELECT run_name, created_at, target_column, feature_version FROM model_registry
ORDER BY created_at DESC, run_name DESC LIMIT 1
"""

LIST_MODEL_RUNS_SQL = """
SELECT (row_number() OVER (ORDER BY created_at DESC, run_name))::INT AS position, run_name, model_family,
       feature_version, split_version, metrics_json, training_snapshot_path AS snapshot_path
FROM model_registry
"""

BEST_STORED_RUN_SQL = """
WITH r AS (
  SELECT feature_version, target_column, run_name, created_at,
         CASE WHEN json_type(try_cast(metrics_json AS JSON), '$.validation.rmse') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN json_extract(try_cast(metrics_json AS JSON), '$.validation.rmse')::DOUBLE END AS validation_rmse
  FROM model_registry),
u AS (SELECT * FROM r WHERE validation_rmse IS NOT NULL AND (isfinite(validation_rmse) OR isinf(validation_rmse)))
SELECT feature_version, target_column, run_name, validation_rmse, runs_considered FROM (
  SELECT *, count(*) OVER (PARTITION BY feature_version, target_column) AS runs_considered,
         row_number() OVER (PARTITION BY feature_version, target_column
                            ORDER BY validation_rmse, created_at DESC, run_name DESC) AS rn
  FROM u) WHERE rn = 1
"""

LATEST_SNAPSHOT_SQL = """
SELECT feature_version,
       arg_max(training_snapshot_path, regexp_extract(training_snapshot_path, '([^/]*)$', 1) || chr(0) || training_snapshot_path) AS snapshot_path,
       count(*) AS runs
FROM model_registry WHERE training_snapshot_path IS NOT NULL GROUP BY feature_version
"""

CONVERT_PREDICTIONS_SQL = """
WITH rng AS (SELECT min(difficulty_estimate) AS lo, greatest(max(difficulty_estimate) - min(difficulty_estimate), 1e-9) AS span
             FROM bank_problems WHERE difficulty_estimate IS NOT NULL),
s AS (SELECT s.run_name, s.problem_id, s.created_at, r.target_column,
             CASE WHEN isfinite(s.predicted_difficulty) OR isinf(s.predicted_difficulty) THEN s.predicted_difficulty END AS d,
             CASE WHEN isfinite(s.predicted_solve_rate) OR isinf(s.predicted_solve_rate) THEN s.predicted_solve_rate END AS r
      FROM model_scores s JOIN model_registry r USING (run_name))
SELECT run_name, problem_id, created_at,
       CASE WHEN target_column IN ('difficulty_estimate', 'predicted_difficulty') THEN d
            WHEN target_column IN ('solve_rate', 'predicted_solve_rate') THEN 1.0 - CASE WHEN r IS NOT NULL THEN least(greatest(r, 0.0), 1.0) END
            ELSE d END AS difficulty,
       CASE WHEN target_column IN ('difficulty_estimate', 'predicted_difficulty')
              THEN CASE WHEN d IS NOT NULL THEN least(greatest(1.0 - (d - lo) / span, 0.0), 1.0) END
            WHEN target_column IN ('solve_rate', 'predicted_solve_rate') THEN CASE WHEN r IS NOT NULL THEN least(greatest(r, 0.0), 1.0) END
       END AS rate
FROM s, rng
"""

_SPLIT_CASE = """CASE WHEN year IN (2021, 2022) THEN 'validation' WHEN year IN (2023, 2024) THEN 'test'
                 WHEN year <= 2020 THEN 'train' ELSE 'holdout' END"""

_METRICS_SELECT = """
count(*) AS n, sqrt(avg((prediction - label) * (prediction - label))) AS rmse, avg(abs(prediction - label)) AS mae,
CASE WHEN count(*) < 2 THEN 0.0
     WHEN var_pop(label) * count(*) = 0 THEN CASE WHEN sum((prediction - label) * (prediction - label)) = 0 THEN 1.0 ELSE 0.0 END
     ELSE 1.0 - sum((prediction - label) * (prediction - label)) / (var_pop(label) * count(*)) END AS r2
"""

REGRESSION_METRICS_SQL = f"""
WITH l AS (
  SELECT run_name, problem_id, CASE WHEN isfinite(predicted_difficulty) OR isinf(predicted_difficulty) THEN predicted_difficulty END AS prediction
  FROM (SELECT *, row_number() OVER (PARTITION BY run_name, problem_id
          ORDER BY created_at DESC, CASE WHEN isfinite(predicted_difficulty) OR isinf(predicted_difficulty) THEN predicted_difficulty END DESC NULLS LAST) AS rn
        FROM model_scores) WHERE rn = 1),
j AS (SELECT l.run_name, l.prediction, p.difficulty_estimate AS label, {_SPLIT_CASE} AS split_name
      FROM l JOIN bank_problems p USING (problem_id)
      WHERE l.prediction IS NOT NULL AND p.difficulty_estimate IS NOT NULL)
SELECT run_name, split_name, {_METRICS_SELECT} FROM j GROUP BY run_name, split_name
"""

_LATEST_SCORE_CTE = """
ls AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_name, problem_id
          ORDER BY created_at DESC, CASE WHEN isfinite(predicted_solve_rate) OR isinf(predicted_solve_rate) THEN predicted_solve_rate END DESC NULLS LAST) AS rn
        FROM model_scores) WHERE rn = 1)
"""

UPSERT_PREDICTIONS_SQL = f"""
WITH k AS (SELECT * FROM model_scores
           WHERE problem_id IN (SELECT problem_id FROM bank_problems) AND run_name IN (SELECT run_name FROM model_registry)),
ls AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_name, problem_id
          ORDER BY created_at DESC, CASE WHEN isfinite(predicted_solve_rate) OR isinf(predicted_solve_rate) THEN predicted_solve_rate END DESC NULLS LAST) AS rn
        FROM k) WHERE rn = 1)
SELECT run_name, problem_id,
       coalesce(CASE WHEN isfinite(predicted_solve_rate) OR isinf(predicted_solve_rate) THEN predicted_solve_rate END, 0.0) AS predicted_solve_rate,
       CASE WHEN isfinite(predicted_difficulty) OR isinf(predicted_difficulty) THEN predicted_difficulty END AS predicted_difficulty
FROM ls
"""

SNAPSHOT_WITH_PREDICTIONS_SQL = f"""
WITH run AS (SELECT run_name FROM model_registry ORDER BY created_at DESC, run_name DESC LIMIT 1),
{_LATEST_SCORE_CTE}
SELECT p.problem_id, p.year, p.contest_type, p.problem_number,
       CASE WHEN isfinite(ls.predicted_solve_rate) OR isinf(ls.predicted_solve_rate) THEN ls.predicted_solve_rate END AS predicted_solve_rate,
       CASE WHEN isfinite(ls.predicted_difficulty) OR isinf(ls.predicted_difficulty) THEN ls.predicted_difficulty END AS predicted_difficulty
FROM bank_problems p LEFT JOIN ls ON ls.problem_id = p.problem_id AND ls.run_name IN (SELECT run_name FROM run)
"""

TARGET_RANGE_SQL = """
SELECT count(*) AS labelled, min(difficulty_estimate) AS min_label, max(difficulty_estimate) AS max_label,
       greatest(max(difficulty_estimate) - min(difficulty_estimate), 1e-9) AS span
FROM bank_problems WHERE difficulty_estimate IS NOT NULL
"""
