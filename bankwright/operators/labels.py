"""Labelled rows, split checks, fill values and the median baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import splits as S
from ..functions import text as T
from .common import latest_per_key
from .medians import exact_medians, listed_values
from .registry import error_metrics

DEFAULT_TARGET = "difficulty_estimate"

# Numeric model inputs read straight from the bank, in model order.
BANK_NUMERIC_INPUTS = (
    "year", "problem_number", "estimated_solve_minutes", "problem_length_words", "problem_length_chars",
    "solution_length_words", "solution_length_chars", "problem_sentence_count", "has_diagram",
    "has_answer_choices", "secondary_topics_count", "techniques_count",
)
CATEGORICAL_INPUTS = ("contest_type", "primary_topic")


def with_split(problems: DataFrame, **split_args) -> DataFrame:
    return problems.withColumn("split_name", S.assign_split("year", **split_args))


def bank_inputs(problems: DataFrame) -> DataFrame:
    """Bank rows with booleans as 0/1 and list sizes (NULL as 0) as numeric inputs."""
    return problems.withColumns({
        "has_diagram": F.col("has_diagram").cast("double"),
        "has_answer_choices": T.non_empty("answer_choices").cast("double"),
        "secondary_topics_count": F.coalesce(F.size("secondary_topics"), F.lit(0)),
        "techniques_count": F.coalesce(F.size("techniques"), F.lit(0)),
    })


def labeled_rows(problems: DataFrame, split: str | None = None, target: str = DEFAULT_TARGET, **split_args) -> DataFrame:
    """Rows with a non-NULL label, optionally of one split."""
    out = with_split(problems, **split_args).where(F.col(target).isNotNull())
    if split is not None:
        out = out.where(F.col("split_name") == F.lit(split))
    return out.select("problem_id", "split_name", F.col(target).alias("label"))


def selection_split_expr(splits_col) -> F.Column:
    """Among the splits present: validation, else test, else train."""
    return (
        F.when(F.array_contains(splits_col, "validation"), F.lit("validation"))
        .when(F.array_contains(splits_col, "test"), F.lit("test"))
        .when(F.array_contains(splits_col, "train"), F.lit("train"))
    )


def validate_snapshot(problems: DataFrame, target: str = DEFAULT_TARGET, **split_args) -> DataFrame:
    """Whether a model can be trained: labelled rows exist, some in train; and the selection split."""
    labelled = with_split(problems, **split_args).where(F.col(target).isNotNull())
    agg = labelled.agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.col("split_name") == "train").alias("labelled_train"),
        F.collect_set("split_name").alias("_splits"),
    )
    return agg.select(
        "labelled", "labelled_train",
        selection_split_expr(F.col("_splits")).alias("selection_split"),
        ((F.col("labelled") > 0) & (F.col("labelled_train") > 0)).alias("valid"),
        F.when(F.col("labelled") == 0, F.lit("no_labeled_rows"))
        .when(F.col("labelled_train") == 0, F.lit("no_labeled_train_rows"))
        .alias("error"),
    )


def train_rows(problems: DataFrame, target: str = DEFAULT_TARGET, **split_args) -> DataFrame:
    return with_split(problems, **split_args).where(F.col(target).isNotNull() & (F.col("split_name") == "train"))


def median_fill_values(frame: DataFrame, inputs) -> DataFrame:
    """Exact median of each numeric input's non-NULL values; all-NULL inputs are dropped."""
    found = exact_medians(listed_values(frame, {c: F.col(c) for c in inputs}))
    rows = [(name, value, n) for name, (value, n) in found.items()]
    return frame.sparkSession.createDataFrame(rows, "input_name string, fill_value double, non_null bigint")


def mode_fill_values(frame: DataFrame, inputs) -> DataFrame:
    """Most frequent non-NULL value of each categorical input; ties go to the smallest value."""
    long = frame.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("input_name"), F.col(c).cast("string").alias("value")) for c in inputs
        ])).alias("kv")
    ).select("kv.input_name", "kv.value").where(F.col("value").isNotNull())
    counts = long.groupBy("input_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    best = latest_per_key(counts, ["input_name"], [F.col("frequency").desc(), F.col("value").asc()])
    return best.select("input_name", F.col("value").alias("fill_value"), "frequency")


def impute_median(problems: DataFrame, target: str = DEFAULT_TARGET, **split_args) -> DataFrame:
    return median_fill_values(bank_inputs(train_rows(problems, target, **split_args)), BANK_NUMERIC_INPUTS)


def impute_mode(problems: DataFrame, target: str = DEFAULT_TARGET, **split_args) -> DataFrame:
    return mode_fill_values(train_rows(problems, target, **split_args), CATEGORICAL_INPUTS)


def evaluation_splits(labelled: DataFrame) -> DataFrame:
    """The splits a model is scored on: train, the selection split and test, each once."""
    present = labelled.agg(F.collect_set("split_name").alias("_splits"))
    chosen = present.select(
        F.array_distinct(F.filter(
            F.array(F.lit("train"), selection_split_expr(F.col("_splits")), F.lit("test")),
            lambda s: s.isNotNull() & F.array_contains(F.col("_splits"), s),
        )).alias("eval_splits")
    )
    return chosen.select(F.explode("eval_splits").alias("split_name"))


def median_baseline(problems: DataFrame, target: str = DEFAULT_TARGET, **split_args) -> DataFrame:
    """Predict the median train label everywhere and score it on train, selection and test."""
    labelled = with_split(problems, **split_args).where(F.col(target).isNotNull()).select(
        "split_name", F.col(target).alias("label")
    )
    train = labelled.where(F.col("split_name") == "train")
    med, _ = exact_medians(listed_values(train, {"label": F.col("label")})).get("label", (None, 0))
    prediction = F.lit(med).cast("double")
    scored = labelled.join(evaluation_splits(labelled), "split_name", "left_semi").withColumn("prediction", prediction)
    scored = scored.where(F.col("prediction").isNotNull())
    metrics = error_metrics(scored, ["split_name"])
    return metrics.select("split_name", "n", prediction.alias("prediction"), "rmse", "mae", "r2")


def approx_label_median(problems: DataFrame, target: str = DEFAULT_TARGET, accuracy: int = 10000) -> DataFrame:
    """Approximate median label per contest type, with rank error about n / accuracy."""
    return problems.where(F.col(target).isNotNull()).groupBy("contest_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col(target), 0.5, accuracy).alias("approx_median"),
    )
