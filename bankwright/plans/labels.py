"""Label, split-check and fill-value jobs over the stored bank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import labels as L
from ..sources.tables import Tables


def labeled_rows(spark: SparkSession, tables_dir: str, split: str | None = None) -> DataFrame:
    """Labelled bank rows, optionally of one split."""
    return L.labeled_rows(Tables(spark, tables_dir).bank_problems, split)


def validate_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the bank can be trained on, and the selection split."""
    return L.validate_snapshot(Tables(spark, tables_dir).bank_problems)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median fill value of each numeric input over labelled train rows."""
    return L.impute_median(Tables(spark, tables_dir).bank_problems)


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent value of each categorical input over labelled train rows."""
    return L.impute_mode(Tables(spark, tables_dir).bank_problems)


def median_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of the median-label baseline per evaluated split."""
    return L.median_baseline(Tables(spark, tables_dir).bank_problems)


def approx_label_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median label per contest type."""
    return L.approx_label_median(Tables(spark, tables_dir).bank_problems)


_SPLIT_CASE = """CASE WHEN year IN (2021, 2022) THEN 'validation' WHEN year IN (2023, 2024) THEN 'test'
                 WHEN year <= 2020 THEN 'train' ELSE 'holdout' END"""

LABELED_ROWS_SQL = f"""
SELECT problem_id, {_SPLIT_CASE} AS split_name, difficulty_estimate AS label
FROM bank_problems WHERE difficulty_estimate IS NOT NULL
"""

VALIDATE_SNAPSHOT_SQL = f"""
WITH l AS (SELECT {_SPLIT_CASE} AS s FROM bank_problems WHERE difficulty_estimate IS NOT NULL)
SELECT count(*) AS labelled, count(*) FILTER (WHERE s = 'train') AS labelled_train,
       CASE WHEN bool_or(s = 'validation') THEN 'validation' WHEN bool_or(s = 'test') THEN 'test'
            WHEN bool_or(s = 'train') THEN 'train' END AS selection_split,
       count(*) > 0 AND count(*) FILTER (WHERE s = 'train') > 0 AS valid,
       CASE WHEN count(*) = 0 THEN 'no_labeled_rows' WHEN count(*) FILTER (WHERE s = 'train') = 0
            THEN 'no_labeled_train_rows' END AS error
FROM l
"""

IMPUTE_MEDIAN_SQL = f"""
WITH t AS (SELECT * FROM bank_problems WHERE difficulty_estimate IS NOT NULL AND {_SPLIT_CASE} = 'train'),
v AS (
  SELECT 'year' AS input_name, year::DOUBLE AS value FROM t
  UNION ALL SELECT 'problem_number', problem_number::DOUBLE FROM t
  UNION ALL SELECT 'estimated_solve_minutes', estimated_solve_minutes FROM t
  UNION ALL SELECT 'problem_length_words', problem_length_words::DOUBLE FROM t
  UNION ALL SELECT 'problem_length_chars', problem_length_chars::DOUBLE FROM t
  UNION ALL SELECT 'solution_length_words', solution_length_words::DOUBLE FROM t
  UNION ALL SELECT 'solution_length_chars', solution_length_chars::DOUBLE FROM t
  UNION ALL SELECT 'problem_sentence_count', problem_sentence_count::DOUBLE FROM t
  UNION ALL SELECT 'has_diagram', has_diagram::DOUBLE FROM t
  UNION ALL SELECT 'has_answer_choices', (coalesce(length(answer_choices) > 0, false))::DOUBLE FROM t
  UNION ALL SELECT 'secondary_topics_count', coalesce(len(secondary_topics), 0)::DOUBLE FROM t
  UNION ALL SELECT 'techniques_count', coalesce(len(techniques), 0)::DOUBLE FROM t)
SELECT input_name, quantile_cont(value, 0.5) AS fill_value, count(value) AS non_null
FROM v GROUP BY input_name HAVING count(value) > 0
"""

IMPUTE_MODE_SQL = f"""
WITH t AS (SELECT * FROM bank_problems WHERE difficulty_estimate IS NOT NULL AND {_SPLIT_CASE} = 'train'),
v AS (SELECT 'contest_type' AS input_name, contest_type AS value FROM t
      UNION ALL SELECT 'primary_topic', primary_topic FROM t),
c AS (SELECT input_name, value, count(*) AS frequency FROM v WHERE value IS NOT NULL GROUP BY input_name, value)
SELECT input_name, value AS fill_value, frequency FROM (
  SELECT *, row_number() OVER (PARTITION BY input_name ORDER BY frequency DESC, value) AS rn FROM c) WHERE rn = 1
"""

MEDIAN_BASELINE_SQL = f"""
WITH l AS (SELECT {_SPLIT_CASE} AS split_name, difficulty_estimate AS label FROM bank_problems
           WHERE difficulty_estimate IS NOT NULL),
m AS (SELECT quantile_cont(label, 0.5) AS prediction FROM l WHERE split_name = 'train'),
sel AS (SELECT CASE WHEN bool_or(split_name = 'validation') THEN 'validation' WHEN bool_or(split_name = 'test') THEN 'test'
                    WHEN bool_or(split_name = 'train') THEN 'train' END AS s FROM l),
e AS (SELECT DISTINCT s FROM (SELECT 'train' AS s UNION ALL SELECT s FROM sel UNION ALL SELECT 'test') WHERE s IS NOT NULL),
j AS (SELECT l.split_name, l.label, m.prediction FROM l, m WHERE l.split_name IN (SELECT s FROM e) AND m.prediction IS NOT NULL)
SELECT split_name, count(*) AS n, any_value(prediction) AS prediction,
       sqrt(avg((prediction - label) * (prediction - label))) AS rmse, avg(abs(prediction - label)) AS mae,
       CASE WHEN count(*) < 2 THEN 0.0
            WHEN var_pop(label) * count(*) = 0 THEN CASE WHEN sum((prediction - label) * (prediction - label)) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1.0 - sum((prediction - label) * (prediction - label)) / (var_pop(label) * count(*)) END AS r2
FROM j GROUP BY split_name
"""
