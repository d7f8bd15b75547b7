"""Data-quality audits of the stored bank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Column length limits of the stored tables, in code points.
PROBLEM_LENGTH_LIMITS = {"problem_id": 80, "url": 255, "contest_type": 32, "primary_topic": 64}
CONTEST_LENGTH_LIMITS = {"contest_key": 64, "contest_type": 32, "variant": 16}


def _too_long(limits: dict[str, int]) -> Column:
    return F.array_max(F.array(*[F.coalesce(F.length(c) > n, F.lit(False)) for c, n in limits.items()]))


def _broken(table: str, rows: DataFrame, unique: dict[str, Column], wrong: dict[str, tuple[Column, str]]) -> DataFrame:
    """(table_name, rule, row_key) of one table, from one pass over it.

    Every row lists the keys that it holds and those that it breaks a rule
    with; a key held twice, or broken once, is reported once.
    """
    held = [F.struct(F.lit(rule).alias("rule"), key.alias("row_key"), F.lit(1).alias("weight")) for rule, key in unique.items()]
    held += [
        F.when(test, F.struct(F.lit(rule).alias("rule"), F.col(key).alias("row_key"), F.lit(2).alias("weight")))
        for rule, (test, key) in wrong.items()
    ]
    listed = rows.select(F.explode(F.array_compact(F.array(*held))).alias("k")).select("k.*")
    # A row without a key cannot repeat one, but it can break any other rule.
    listed = listed.where(F.col("row_key").isNotNull() | (F.col("weight") > 1))
    found = listed.groupBy("rule", "row_key").agg(F.sum("weight").alias("weight")).where(F.col("weight") > 1)
    return found.select(F.lit(table).alias("table_name"), "rule", "row_key")


def constraint_violations(problems: DataFrame, contests: DataFrame) -> DataFrame:
    """One row per (table, rule, key) that breaks a uniqueness, key, check or length rule."""
    known = contests.select("contest_key", F.lit(True).alias("_known")).distinct()
    placed = problems.select(*PROBLEM_LENGTH_LIMITS, "contest_key", "problem_number").join(known, "contest_key", "left")
    number = F.concat_ws("|", "contest_key", F.col("problem_number").cast("string"))
    in_bank = _broken(
        "bank_problems",
        placed,
        {"unique_problem_id": F.col("problem_id"), "unique_url": F.col("url"), "unique_contest_number": number},
        {
            "problem_number_positive": (F.col("problem_number") <= 0, "problem_id"),
            "contest_fk": (F.col("_known").isNull(), "problem_id"),
            "length": (_too_long(PROBLEM_LENGTH_LIMITS), "problem_id"),
        },
    )
    in_contests = _broken(
        "bank_contests",
        contests,
        {"unique_contest_key": F.col("contest_key")},
        {"length": (_too_long(CONTEST_LENGTH_LIMITS), "contest_key")},
    )
    return in_bank.unionByName(in_contests)


def catalog_mismatches(contests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Stored contests whose type is unknown or whose size differs from the catalog."""
    cat = catalog.select("contest_type", F.col("problems").alias("catalog_problems"))
    joined = contests.select("contest_key", "contest_type", "num_problems").join(cat, "contest_type", "left")
    bad = F.col("catalog_problems").isNull() | ~F.col("num_problems").eqNullSafe(F.col("catalog_problems"))
    return joined.where(bad).select("contest_key", "contest_type", "num_problems", "catalog_problems")


def orphan_references(tags: DataFrame, scores: DataFrame, problems: DataFrame) -> DataFrame:
    """Tag edits and stored predictions naming problems missing from the bank, counted per id."""
    refs = tags.select(F.lit("problem_tags").alias("source"), "problem_id").unionByName(
        scores.select(F.lit("model_scores").alias("source"), "problem_id")
    )
    counted = refs.groupBy("source", "problem_id").agg(F.count(F.lit(1)).alias("rows"))
    return counted.join(problems.select("problem_id"), "problem_id", "left_anti").select("source", "problem_id", "rows")
