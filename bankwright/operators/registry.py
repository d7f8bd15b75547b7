"""Model registry and stored predictions: latest runs, conversions and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import numeric as N
from ..functions import splits as S
from .common import latest_per_key, nan_low, ranked

DIFFICULTY_TARGETS = ("difficulty_estimate", "predicted_difficulty")
RATE_TARGETS = ("solve_rate", "predicted_solve_rate")


def latest_scores(scores: DataFrame, run_name: str | None = None, tie: str = "predicted_solve_rate") -> DataFrame:
    """One score row per (run, problem): greatest created_at, ties by the greater ``tie`` value (NULL/NaN lowest)."""
    if run_name is not None:
        scores = scores.where(F.col("run_name") == F.lit(run_name))
    return latest_per_key(
        scores,
        ["run_name", "problem_id"],
        [F.col("created_at").desc(), nan_low(tie).desc_nulls_last()],
    )


def snapshot_with_predictions(problems: DataFrame, scores: DataFrame, run_name: str) -> DataFrame:
    """Every bank problem with one run's prediction, NULL when unscored; NaN read as NULL."""
    latest = latest_scores(scores, run_name).select(
        "problem_id",
        N.nan_to_null("predicted_solve_rate").alias("predicted_solve_rate"),
        N.nan_to_null("predicted_difficulty").alias("predicted_difficulty"),
    )
    return problems.select("problem_id", "year", "contest_type", "problem_number").join(latest, "problem_id", "left")


def stored_predictions(scores: DataFrame, problems: DataFrame, registry: DataFrame) -> DataFrame:
    """Predictions as stored: known runs and problems only, last write per key wins.

    A missing or NaN solve rate is stored as 0.0; a NaN difficulty as NULL.
    """
    known = scores.join(problems.select("problem_id"), "problem_id", "left_semi").join(
        registry.select("run_name"), "run_name", "left_semi"
    )
    latest = latest_scores(known)
    rate = F.col("predicted_solve_rate")
    return latest.select(
        "run_name",
        "problem_id",
        F.when(rate.isNull() | F.isnan(rate), F.lit(0.0)).otherwise(rate).alias("predicted_solve_rate"),
        N.nan_to_null("predicted_difficulty").alias("predicted_difficulty"),
        "created_at",
    )


def with_run_scores(scores: DataFrame, predicted: DataFrame, run_name: str, now) -> DataFrame:
    """``scores`` after one run's predictions are stored: one row per problem of the run, the new ones winning.

    Rows of other runs are passed on without a shuffle.
    """
    new = predicted.select(
        F.lit(run_name).alias("run_name"), "problem_id", "predicted_solve_rate", "predicted_difficulty",
        F.lit(now).cast(scores.schema["created_at"].dataType).alias("created_at"),
    )
    earlier = scores.where(F.col("run_name") == run_name).join(new, "problem_id", "left_anti")
    return scores.where(~F.col("run_name").eqNullSafe(F.lit(run_name))).unionByName(latest_scores(earlier)).unionByName(new)


def label_range(problems: DataFrame, label: str = "difficulty_estimate") -> DataFrame:
    """Count, minimum and maximum of the non-NULL label, and the span used for conversions."""
    y = F.col(label)
    return problems.where(y.isNotNull()).agg(
        F.count(F.lit(1)).alias("labelled"),
        F.min(y).alias("min_label"),
        F.max(y).alias("max_label"),
    ).withColumn("span", F.greatest(F.col("max_label") - F.col("min_label"), F.lit(1e-9)))


def convert_prediction_columns(target, raw_difficulty, raw_rate, lo, span):
    """(difficulty, rate) for a run's target, following the three conversion modes."""
    target = F.col(target) if isinstance(target, str) else target
    d = N.nan_to_null(raw_difficulty)
    r = N.nan_to_null(raw_rate)
    is_diff = target.isin(*DIFFICULTY_TARGETS)
    is_rate = target.isin(*RATE_TARGETS)
    rate_from_diff = N.clip_unit(F.lit(1.0) - (d - lo) / span)
    rate_clipped = N.clip_unit(r)
    difficulty = F.when(is_diff, d).when(is_rate, F.lit(1.0) - rate_clipped).otherwise(d)
    rate = F.when(is_diff, rate_from_diff).when(is_rate, rate_clipped).otherwise(F.lit(None).cast("double"))
    return difficulty, rate


def convert_predictions(scores: DataFrame, registry: DataFrame, problems: DataFrame) -> DataFrame:
    """Each stored score row as (difficulty, rate) according to its run's target."""
    lo, span = label_range(problems).select("min_label", "span").first()
    joined = scores.join(registry.select("run_name", "target_column"), "run_name", "inner")
    difficulty, rate = convert_prediction_columns(
        "target_column", F.col("predicted_difficulty"), F.col("predicted_solve_rate"),
        F.lit(lo).cast("double"), F.lit(span).cast("double"),
    )
    return joined.select("run_name", "problem_id", "created_at", difficulty.alias("difficulty"), rate.alias("rate"))


def error_metrics(df: DataFrame, group_cols, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """RMSE, MAE and R squared per group, with the small-sample conventions.

    R squared is 0.0 under two rows; with a constant label it is 1.0 for a
    perfect fit and 0.0 otherwise.  All sums are ordinary partial aggregates.
    """
    e = F.col(prediction) - F.col(label)
    agg = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("_sse"),
        F.sum(F.abs(e)).alias("_sae"),
        F.var_pop(F.col(label)).alias("_var"),
    )
    n = F.col("n")
    sse = F.col("_sse")
    sst = F.col("_var") * n
    r2 = (
        F.when(n < 2, F.lit(0.0))
        .when(sst == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / sst)
    )
    return agg.select(
        *group_cols, "n",
        F.sqrt(sse / n).alias("rmse"),
        (F.col("_sae") / n).alias("mae"),
        r2.alias("r2"),
    )


def regression_metrics(scores: DataFrame, problems: DataFrame, **split_args) -> DataFrame:
    """Each stored run's predicted difficulty against the bank's labels, per split."""
    latest = latest_scores(scores, tie="predicted_difficulty").select(
        "run_name", "problem_id", N.nan_to_null("predicted_difficulty").alias("prediction")
    )
    labelled = problems.where(F.col("difficulty_estimate").isNotNull()).select(
        "problem_id", F.col("difficulty_estimate").alias("label"), S.assign_split("year", **split_args).alias("split_name")
    )
    rows = latest.join(labelled, "problem_id", "inner").where(F.col("prediction").isNotNull())
    return error_metrics(rows, ["run_name", "split_name"])


def latest_model_run(registry: DataFrame) -> DataFrame:
    """The most recently created run (ties: greatest run_name); no row for an empty registry."""
    best = F.max_by(
        F.struct("run_name", "created_at", "target_column", "feature_version"),
        F.struct("created_at", "run_name"),
    )
    return registry.agg(best.alias("r"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0).select("r.*")


def list_model_runs(registry: DataFrame) -> DataFrame:
    out = ranked(
        registry.withColumn("_day", F.to_date("created_at")),
        [("_day", False), ("created_at", False), ("run_name", True)],
    )
    return out.select(
        "position", "run_name", "model_family", "feature_version", "split_version", "metrics_json",
        F.col("training_snapshot_path").alias("snapshot_path"),
    )


def best_stored_run(registry: DataFrame) -> DataFrame:
    """Per (feature version, target), the run with the lowest stored validation RMSE."""
    value = F.try_variant_get(F.try_parse_json(F.col("metrics_json")), "$.validation.rmse", "variant")
    # Only a JSON number counts; a numeric string such as "0.5" does not.
    is_number = F.regexp_like(F.schema_of_variant(value), F.lit(r"^(DOUBLE|FLOAT|BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*)$"))
    usable = registry.select(
        "feature_version", "target_column", "run_name", "created_at",
        F.when(is_number, value.cast("double")).alias("validation_rmse"),
    ).where(F.col("validation_rmse").isNotNull() & ~F.isnan("validation_rmse"))
    w = Window.partitionBy("feature_version", "target_column")
    best = usable.withColumn("runs_considered", F.count(F.lit(1)).over(w))
    best = latest_per_key(
        best,
        ["feature_version", "target_column"],
        [F.col("validation_rmse").asc(), F.col("created_at").desc(), F.col("run_name").desc()],
    )
    return best.select("feature_version", "target_column", "run_name", "validation_rmse", "runs_considered")


def latest_snapshot(registry: DataFrame) -> DataFrame:
    """Per feature version, the snapshot path with the greatest file name (ties: full path)."""
    rows = registry.where(F.col("training_snapshot_path").isNotNull()).select(
        "feature_version",
        F.col("training_snapshot_path").alias("snapshot_path"),
        F.regexp_extract("training_snapshot_path", r"([^/]*)$", 1).alias("_file"),
    )
    return rows.groupBy("feature_version").agg(
        F.max_by("snapshot_path", F.struct("_file", "snapshot_path")).alias("snapshot_path"),
        F.count(F.lit(1)).alias("runs"),
    )
