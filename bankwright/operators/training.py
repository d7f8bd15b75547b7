"""Difficulty models with MLlib: inputs, fill values, encodings, fits, comparison and scoring.

A model frame has the inputs by name, ``split_name`` and ``label``.  It comes
from the bank (``model_frame``) or from a frozen snapshot (``snapshot_frame``),
whose inputs follow the feature payload.  Candidates are fitted on labelled
train rows and judged on the selection split; the winner is fitted again on
every labelled row.  Fill values, categories and encoding are stages of the
fitted pipeline, so a saved model takes frames as they are.

Only small, bounded things reach the Spark driver program: payload key names, fill values
(one per input), category lists (one per category) and metrics.  Fits run as
MLlib jobs over a persisted frame.
"""

from __future__ import annotations

import json
import os
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import numeric as N
from ..functions import splits as S
from ..functions import text as T
from .labels import BANK_NUMERIC_INPUTS, CATEGORICAL_INPUTS, DEFAULT_TARGET
from .medians import exact_medians, listed_values
from .registry import error_metrics

MODEL_ORDER = ("dummy_median", "random_forest", "gradient_boosting")
PAYLOAD_PREFIX = "feature__"
NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")

# Labelled rows that one partition of the training data holds, at least and at most, about; small fits are then not all task overhead.
LEAST_PARTITION_ROWS = 10_000
PARTITION_ROWS = 50_000
# The same for a part of the forest, which costs each partition the statistics of every node, however few rows are in it.
FOREST_PARTITION_ROWS = 400_000


@dataclass(frozen=True)
class TreeSettings:
    """Trees of the forest, rounds and step of boosting, and the shape of each tree.

    Forest trees grow until their leaves are pure or small, 30 being the
    greatest depth MLlib has.  Boosting adds many small steps, so its trees are
    shallow; deeper ones fit no better on held-out years and take far longer.
    """

    trees: int = 300
    rounds: int = 250
    step: float = 0.05
    min_leaf_rows: int = 2
    forest_depth: int = 30
    boosting_depth: int = 5
    seed: int = 42


@dataclass(frozen=True)
class Inputs:
    """Names of a model's inputs, in the order in which the model takes them."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]


def _value_kind(kind: Column) -> Column:
    return (
        F.when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.isin(*NUMERIC_KINDS) | kind.startswith("DECIMAL"), F.lit("numeric"))
        .when(kind == "VOID", F.lit(None))
        .otherwise(F.lit("text"))
    )


def payload_values(frame: DataFrame, payload: str = "features_json") -> DataFrame:
    """(problem_id, key, kind, value as double) per payload entry; non-object payloads give nothing."""
    entries = frame.select("problem_id", F.explode(F.from_json(payload, "map<string,variant>")).alias("key", "v"))
    return entries.select(
        "problem_id", "key", _value_kind(F.schema_of_variant("v")).alias("kind"),
        F.try_variant_get("v", "$", "double").alias("value"),
    )


def feature_key_profile(frame: DataFrame, payload: str = "features_json") -> DataFrame:
    """Distinct payload keys with their kind and whether each becomes a model input.

    A key is boolean or numeric when all its non-null values are; keys with
    text, mixed or only null values are not used.
    """
    values = payload_values(frame, payload)
    per_key = values.groupBy("key").agg(
        F.collect_set("kind").alias("kinds"), F.count("kind").alias("non_null"), F.count(F.lit(1)).alias("rows")
    )
    kind = (
        F.when(F.size("kinds") == 0, F.lit("null"))
        .when(F.size("kinds") > 1, F.lit("mixed"))
        .otherwise(F.element_at("kinds", 1))
    )
    return per_key.select(
        "key", kind.alias("kind"), "rows", "non_null",
        kind.isin("boolean", "numeric").alias("model_input"),
    )


def flatten_payload(frame: DataFrame, keys: list[str], payload: str = "features_json") -> DataFrame:
    """One ``feature__<key>`` double column per payload key (booleans as 0/1, missing as NULL)."""
    parsed = F.from_json(payload, "map<string,variant>")
    cols = [
        F.try_variant_get(F.element_at(parsed, F.lit(k)), "$", "double").alias(PAYLOAD_PREFIX + k) for k in keys
    ]
    return frame.select("*", *cols)


def input_keys(frame: DataFrame, payload: str = "features_json") -> list[str]:
    """Sorted payload keys that become model inputs (a bounded list of names)."""
    rows = feature_key_profile(frame, payload).where("model_input").select("key").collect()
    return sorted(r[0] for r in rows)


def model_frame(problems: DataFrame, contests: DataFrame | None, target: str = DEFAULT_TARGET, **split_args) -> DataFrame:
    """Bank rows as model inputs, with the split and the label.

    Numeric inputs: year, problem number, stored minutes, the five stored
    text counts, diagram and answer-choice flags, topic and technique counts
    (NULL as 0), and the two feature ratios.  Problems whose contest is not
    stored keep a NULL position ratio, filled later like any gap.
    """
    base = problems
    if contests is not None:
        base = base.join(contests.select("contest_key", "num_problems"), "contest_key", "left")
    else:
        base = base.withColumn("num_problems", F.lit(None).cast("int"))
    words = F.col("problem_length_words")
    return base.select(
        "problem_id", "contest_type", "primary_topic",
        "year", "problem_number", "estimated_solve_minutes", "problem_length_words", "problem_length_chars",
        "solution_length_words", "solution_length_chars", "problem_sentence_count",
        F.col("has_diagram").cast("double").alias("has_diagram"),
        T.non_empty("answer_choices").cast("double").alias("has_answer_choices"),
        F.coalesce(F.size("secondary_topics"), F.lit(0)).cast("double").alias("secondary_topics_count"),
        F.coalesce(F.size("techniques"), F.lit(0)).cast("double").alias("techniques_count"),
        N.safe_ratio("problem_number", "num_problems", 4).alias(PAYLOAD_PREFIX + "contest_position_ratio"),
        N.safe_ratio(F.coalesce(F.col("solution_length_words"), F.lit(0)), words, 4)
        .alias(PAYLOAD_PREFIX + "solution_to_problem_word_ratio"),
        S.assign_split("year", **split_args).alias("split_name"),
        F.col(target).cast("double").alias("label"),
    )


NUMERIC_INPUTS = BANK_NUMERIC_INPUTS + (
    PAYLOAD_PREFIX + "contest_position_ratio", PAYLOAD_PREFIX + "solution_to_problem_word_ratio",
)


BANK_INPUTS = Inputs(NUMERIC_INPUTS, CATEGORICAL_INPUTS)
SNAPSHOT_INPUTS = (*BANK_NUMERIC_INPUTS[:2], DEFAULT_TARGET, *BANK_NUMERIC_INPUTS[2:])


def list_count(frame: DataFrame, column: str) -> Column:
    """Length of a list column, which may also be JSON text; anything else counts 0."""
    if frame.schema[column].dataType.typeName() == "string":
        parsed = F.try_variant_get(F.try_parse_json(column), "$", "array<variant>")
        return F.coalesce(F.size(parsed), F.lit(0)).cast("double")
    return F.coalesce(F.size(column), F.lit(0)).cast("double")


def snapshot_frame(snapshot: DataFrame, target: str = DEFAULT_TARGET) -> tuple[DataFrame, Inputs]:
    """A frozen snapshot as a model frame, and its inputs.

    Inputs are the snapshot's numbers, flags and list lengths, and every
    payload key whose values are all numbers or all booleans.  The target is
    never one of them, neither as a column nor as a payload key.  Raises
    ValueError when the snapshot lacks the target or a key column.
    """
    missing = sorted({"problem_id", "split_name", target} - set(snapshot.columns))
    if missing:
        raise ValueError(f"snapshot lacks columns: {', '.join(missing)}")
    keys = [k for k in input_keys(snapshot) if k != target]
    counts = {f"{c}_count": list_count(snapshot, c) for c in ("secondary_topics", "techniques") if c in snapshot.columns}
    flat = flatten_payload(snapshot, keys).withColumns({**counts, "label": F.col(target).cast("double")})
    plain = [c for c in SNAPSHOT_INPUTS if c in flat.columns and c != target]
    inputs = Inputs((*plain, *(PAYLOAD_PREFIX + k for k in keys)), tuple(c for c in CATEGORICAL_INPUTS if c in flat.columns and c != target))
    numbers = [F.col(_quoted(c)).cast("double").alias(c) for c in inputs.numeric]
    return flat.select("problem_id", "split_name", "label", *numbers, *inputs.categorical), inputs


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def fill_values(rows: DataFrame, inputs: Inputs) -> tuple[dict[str, float], dict[str, str]]:
    """Exact medians and most frequent values over the given rows; inputs without any value are left out.

    Medians are exact, where MLlib's ``Imputer`` picks a data point; the mode
    breaks ties toward the smallest value.
    """
    found = exact_medians(listed_values(rows, {c: F.col(_quoted(c)) for c in inputs.numeric})) if inputs.numeric else {}
    medians = {c: found[c][0] for c in inputs.numeric if c in found}
    aggs = [F.mode(F.col(_quoted(c)).cast("string"), deterministic=True).alias(f"o_{i}") for i, c in enumerate(inputs.categorical)]
    row = rows.agg(F.count("*").alias("n"), *aggs).first()
    modes = {c: row[f"o_{i}"] for i, c in enumerate(inputs.categorical) if row[f"o_{i}"] is not None}
    return medians, modes


def fit_encoder(rows: DataFrame, inputs: Inputs) -> PipelineModel:
    """Stages that turn a frame's inputs into the vector ``features``, fitted on the given rows.

    Gaps take the rows' median or most frequent value.  Categories become
    sparse indicators in sorted order; a category that the rows lack has none.
    """
    medians, modes = fill_values(rows, inputs)
    filled = [f"coalesce(nanvl(CAST({_quoted(c)} AS DOUBLE), NULL), CAST('{v!r}' AS DOUBLE)) AS _number_{i}" for i, (c, v) in enumerate(medians.items())]
    for i, (c, v) in enumerate(modes.items()):
        text = v.replace("\\", "\\\\").replace("'", "\\'")
        filled.append(f"coalesce(CAST({_quoted(c)} AS STRING), '{text}') AS _category_{i}")
    stages = [SQLTransformer(statement=f"SELECT {', '.join(['*', *filled])} FROM __THIS__")]
    columns = [f"_number_{i}" for i in range(len(medians))]
    if modes:
        names = [[f"_{kind}_{i}" for i in range(len(modes))] for kind in ("category", "index", "indicators")]
        # Unseen categories get an index of their own, which the encoder drops.
        stages.append(StringIndexer(inputCols=names[0], outputCols=names[1], stringOrderType="alphabetAsc", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=names[1], outputCols=names[2], dropLast=True))
        columns += names[2]
    stages.append(VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="keep"))
    return Pipeline(stages=stages).fit(rows)


def fit_forest(encoded: DataFrame, settings: TreeSettings):
    """The random forest; on many rows its trees are shared out among fits that run at once, and ``prediction`` is the mean over all trees.

    A fit sends the statistics of each node from every partition, and most
    nodes of deep trees have few rows.  Several fits over few partitions each
    therefore keep all cores busy with far less to send than one over many.
    """
    n, cores = encoded.count(), encoded.sparkSession.sparkContext.defaultParallelism
    # Deep trees take many passes; with its nodes kept, a row need not go down every tree from the root in each of them.
    forest = RandomForestRegressor(
        numTrees=settings.trees, maxDepth=settings.forest_depth, minInstancesPerNode=settings.min_leaf_rows,
        featureSubsetStrategy="all", cacheNodeIds=True, seed=settings.seed, labelCol="label",
    )
    if n <= LEAST_PARTITION_ROWS:
        return forest.fit(encoded)
    least = max(2, -(-n // FOREST_PARTITION_ROWS))
    fits = max(1, min(settings.trees, cores // least))
    rows = encoded.coalesce(-(-max(least, cores) // fits))
    if fits == 1:
        return forest.fit(rows)
    sizes = [settings.trees // fits + (i < settings.trees % fits) for i in range(fits)]
    own = [{forest.numTrees: size, forest.seed: settings.seed + i, forest.predictionCol: f"_forest_{i}"} for i, size in enumerate(sizes)]
    tasks = [inheritable_thread_target(encoded.sparkSession)(partial(forest.fit, rows, params)) for params in own]
    with ThreadPool(fits) as pool:
        parts = pool.map(lambda task: task(), tasks)
    total = " + ".join(f"{size} * _forest_{i}" for i, size in enumerate(sizes))
    return PipelineModel(stages=[*parts, SQLTransformer(statement=f"SELECT *, ({total}) / {settings.trees} AS prediction FROM __THIS__")])


def fit_regressor(name: str, encoded: DataFrame, settings: TreeSettings):
    """One fitted candidate over ``features`` and ``label``."""
    if name == "dummy_median":
        value, _ = exact_medians(listed_values(encoded, {"label": F.col("label")}))["label"]
        return SQLTransformer(statement=f"SELECT *, CAST('{value!r}' AS DOUBLE) AS prediction FROM __THIS__")
    if name == "random_forest":
        return fit_forest(encoded, settings)
    if name == "gradient_boosting":
        boosting = GBTRegressor(
            maxIter=settings.rounds, stepSize=settings.step, maxDepth=settings.boosting_depth,
            minInstancesPerNode=settings.min_leaf_rows, seed=settings.seed, labelCol="label",
        )
        return boosting.fit(encoded)
    raise ValueError(f"unknown model {name!r}")


def _encoded(encoder: PipelineModel, rows: DataFrame) -> DataFrame:
    """The rows' label, split and features, dealt evenly to as many partitions as their number needs, a multiple of the cores if they are many."""
    n, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    parts = min(-(-n // LEAST_PARTITION_ROWS), -(-n // (PARTITION_ROWS * cores)) * cores)
    # Files often hold the rows of one split, so joining them would leave the train rows to a few tasks.
    spread = rows.repartition(parts) if parts > 1 else rows.coalesce(1)
    return encoder.transform(spread).select("split_name", "label", "features")


def one_hot(frame: DataFrame, train: DataFrame, categorical=CATEGORICAL_INPUTS) -> DataFrame:
    """Indicator columns ``<input>__<category>`` over sorted training categories."""
    _, modes = fill_values(train, Inputs((), tuple(categorical)))
    cols = []
    for c, mode in modes.items():
        filled = F.coalesce(F.col(c), F.lit(mode))
        categories = sorted(r[0] for r in train.select(filled.alias("v")).distinct().collect())
        cols += [(filled == F.lit(cat)).cast("int").alias(f"{c}__{cat}") for cat in categories]
    return frame.select("problem_id", *categorical, *cols)


def selection_split(splits: Sequence[str]) -> str | None:
    """Validation if it has labelled rows, else test, else train."""
    return next((s for s in ("validation", "test", "train") if s in splits), None)


def check_trainable(frame: DataFrame) -> None:
    """Raise ValueError unless the model frame has labelled rows, some of them for training."""
    labelled = {r.split_name: r["count"] for r in frame.where("label is not null").groupBy("split_name").count().collect()}
    if not labelled:
        raise ValueError("no labelled rows")
    if not labelled.get("train"):
        raise ValueError("no labelled train rows")


def compare_models(frame: DataFrame, inputs: Inputs = BANK_INPUTS, models=MODEL_ORDER, settings: TreeSettings = TreeSettings()) -> DataFrame:
    """Fit each candidate on labelled train rows and score train, the selection split and test.

    Columns: model, split_name, n, rmse, mae, r2, selected.
    """
    labelled = frame.where(F.col("label").isNotNull())
    encoder = fit_encoder(labelled.where(F.col("split_name") == "train"), inputs)
    encoded = _encoded(encoder, labelled).persist()
    chosen = selection_split([r[0] for r in encoded.select("split_name").distinct().collect()])
    scored = encoded.where(F.col("split_name").isin("train", "test", chosen))

    def judged(name: str) -> list:
        fitted = fit_regressor(name, encoded.where(F.col("split_name") == "train"), settings)
        return error_metrics(fitted.transform(scored), ["split_name"]).select(F.lit(name).alias("model"), "*").collect()

    # Boosting is thousands of short jobs, which leave most cores idle; the forest is fitted meanwhile.
    tasks = [inheritable_thread_target(frame.sparkSession)(partial(judged, name)) for name in models]
    with ThreadPool(len(models)) as pool:
        results = [r for found in pool.map(lambda task: task(), tasks) for r in found]
    encoded.unpersist()
    best = min((r.rmse, models.index(r.model)) for r in results if r.split_name == chosen)[1]
    rows = [(*r, r.model == models[best]) for r in results]
    return frame.sparkSession.createDataFrame(
        rows, "model string, split_name string, n bigint, rmse double, mae double, r2 double, selected boolean"
    )


def fit_model(frame: DataFrame, name: str, inputs: Inputs = BANK_INPUTS, fit_on: str = "train", settings: TreeSettings = TreeSettings()) -> PipelineModel:
    """Fit encoder and model on labelled train rows, or with ``fit_on="all"`` on every labelled row."""
    rows = frame.where(F.col("label").isNotNull())
    if fit_on != "all":
        rows = rows.where(F.col("split_name") == fit_on)
    encoder = fit_encoder(rows, inputs)
    encoded = _encoded(encoder, rows).persist()
    fitted = fit_regressor(name, encoded, settings)
    encoded.unpersist()
    return PipelineModel(stages=[*encoder.stages, fitted])


def save_model(spark: SparkSession, model: PipelineModel, name: str, target: str, inputs: Inputs, path: str) -> None:
    """Write the pipeline to ``path``/model and what it is and takes, as JSON, to ``path``/inputs.  Neither may exist."""
    model.save(os.path.join(path, "model"))
    facts = {"model": name, "target_column": target, **asdict(inputs)}
    spark.createDataFrame([(json.dumps(facts),)], "facts string").coalesce(1).write.text(os.path.join(path, "inputs"))


def load_model(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    """A saved pipeline and its facts: model, target_column, numeric and categorical inputs."""
    return PipelineModel.load(os.path.join(path, "model")), json.loads(spark.read.text(os.path.join(path, "inputs")).first()[0])


def predict(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """(problem_id, prediction) for every row of a model frame."""
    return model.transform(frame).select("problem_id", "prediction")


def stored_metrics(comparison: DataFrame) -> dict:
    """Every candidate's errors by split, and those of the selected one at the top, where stored runs are compared."""
    models: dict[str, dict] = {}
    selected = None
    for r in comparison.collect():
        models.setdefault(r.model, {})[r.split_name] = {"rmse": r.rmse, "mae": r.mae, "r2": r.r2, "n": r.n}
        selected = r.model if r.selected else selected
    return {"selected_model": selected, "models": models, **models[selected]}
