"""Operators over the stored bank: filters, listings, counts, keys and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import keys as K
from ..functions import numeric as N
from ..functions import splits as S
from ..functions import text as T
from .common import broadcast_if_small, ranked


def filter_problems(problems: DataFrame, contest_type: str | None = None, year: int | None = None) -> DataFrame:
    """Optional exact filters; NULL or '' type and NULL or 0 year mean no filter.

    The predicates are plain column comparisons, so they reach the Parquet scan.
    """
    out = problems
    if contest_type:
        out = out.where(F.col("contest_type") == F.lit(contest_type))
    if year:
        out = out.where(F.col("year") == F.lit(int(year)))
    return out


def problem_count(problems: DataFrame) -> DataFrame:
    return problems.agg(F.count(F.lit(1)).alias("problems"))


def problems_by_type(problems: DataFrame) -> DataFrame:
    """Count per contest type, ranked by type in binary order (``AMC_8`` after ``AMC_12B``)."""
    counts = problems.groupBy("contest_type").agg(F.count(F.lit(1)).alias("problems"))
    # One row per contest type: the window orders a handful of rows.
    return counts.withColumn("position", F.row_number().over(Window.orderBy("contest_type")).cast("int"))


def list_contests(contests: DataFrame) -> DataFrame:
    """Contests, newest year first, then type and key."""
    out = ranked(
        contests,
        [("year", False), ("contest_type", True), ("contest_key", True)],
    )
    return out.select("position", "contest_key", "contest_type", "year", "variant", "num_problems")


def list_problems(
    problems: DataFrame,
    contest_type: str | None = None,
    year: int | None = None,
    limit: int = 50,
    offset: int = 0,
) -> DataFrame:
    """One page of the problem listing: filter first, then sort, skip ``offset`` and take ``limit``."""
    if not 1 <= int(limit) <= 500:
        raise ValueError("limit must be between 1 and 500")
    if int(offset) < 0:
        raise ValueError("offset must be >= 0")
    order = [F.col("year").desc(), F.col("contest_type").asc(), F.col("problem_number").asc(), F.col("problem_id").asc()]
    page = (
        filter_problems(problems, contest_type, year)
        .select(
            "problem_id", "contest_type", "year", "problem_number", "difficulty_estimate",
            "has_diagram", "primary_topic", "techniques",
        )
        .orderBy(*order)
        .offset(int(offset))
        .limit(int(limit))
    )
    # At most ``limit`` rows remain, so numbering them in one window is cheap.
    return page.select(
        (F.lit(int(offset)) + F.row_number().over(Window.orderBy(*order))).cast("int").alias("position"),
        "problem_id", "contest_type", "year", "problem_number", "difficulty_estimate",
        "has_diagram", "primary_topic", "techniques",
    )


def canonical_order(problems: DataFrame) -> DataFrame:
    """Rank by year, type (binary), number, then id, as exports are ordered."""
    out = ranked(
        problems.select("problem_id", "year", "contest_type", "problem_number"),
        [("year", True), ("contest_type", True), ("problem_number", True), ("problem_id", True)],
        name="rank",
    )
    return out.select("problem_id", F.col("rank").cast("long").alias("rank"))


def contest_keys(problems: DataFrame, base_url: str = K.WIKI_BASE_URL) -> DataFrame:
    """Derive keys and URL from (year, type, number) and flag stored keys that disagree."""
    ckey = K.contest_key("year", "contest_type")
    derived = problems.select(
        "problem_id",
        F.col("contest_key").alias("stored_contest_key"),
        F.col("url").alias("stored_url"),
        ckey.alias("contest_key"),
        K.contest_variant("year", "contest_type").alias("variant"),
        K.problem_key(ckey, "problem_number").alias("problem_key"),
        K.problem_url(ckey, "problem_number", base_url).alias("url"),
    )
    consistent = (
        F.coalesce(F.col("problem_key") == F.col("problem_id"), F.lit(False))
        & F.coalesce(F.col("contest_key") == F.col("stored_contest_key"), F.lit(False))
        & F.coalesce(F.col("url") == F.col("stored_url"), F.lit(False))
    )
    return derived.select("problem_id", "contest_key", "variant", "problem_key", "url", consistent.alias("consistent"))


def with_catalog(problems: DataFrame, catalog: DataFrame) -> DataFrame:
    """Inner join to the contest catalog; unknown types are dropped."""
    cat = catalog.select(
        "contest_type",
        F.col("problems").alias("catalog_problems"),
        F.col("diff_min").alias("catalog_lo"),
        F.col("diff_max").alias("catalog_hi"),
    )
    return problems.join(broadcast_if_small(cat), "contest_type", "inner")


def difficulty_estimates(problems: DataFrame, catalog: DataFrame) -> DataFrame:
    joined = with_catalog(problems.select("problem_id", "contest_type", "problem_number", "difficulty_estimate"), catalog)
    value = N.difficulty_from_position("problem_number", "catalog_problems", "catalog_lo", "catalog_hi", 3)
    out = joined.withColumn("estimate", value)
    stored = F.col("difficulty_estimate")
    return out.select(
        "problem_id",
        F.col("estimate").alias("difficulty_estimate"),
        (stored.isNull() | ~stored.eqNullSafe(F.col("estimate"))).alias("stored_differs"),
    )


def solve_minutes(problems: DataFrame) -> DataFrame:
    stored = F.col("estimated_solve_minutes")
    return problems.select(
        "problem_id",
        N.solve_minutes(stored, "problem_length_words", rounded=True).alias("minutes"),
        (stored.isNull() | (stored == 0)).alias("used_fallback"),
    )


def problems_with_contest(problems: DataFrame, contests: DataFrame) -> DataFrame:
    """Inner join on contest_key; problems of unknown contests are dropped."""
    return problems.select("problem_id", "contest_key", "year", "contest_type", "problem_number").join(
        contests.select("contest_key", "num_problems"), "contest_key", "inner"
    ).select("problem_id", "contest_key", "year", "contest_type", "problem_number", "num_problems")


def text_counts(problems: DataFrame) -> DataFrame:
    """Recompute text counts and flag any stored count that is present but stale."""
    out = problems.select(
        "problem_id",
        T.word_count("problem_text").alias("problem_words"),
        T.char_count("problem_text").alias("problem_chars"),
        T.word_count("solution_text").alias("solution_words"),
        T.char_count("solution_text").alias("solution_chars"),
        T.sentence_count("problem_text").alias("problem_sentences"),
        "problem_length_words", "problem_length_chars", "solution_length_words",
        "solution_length_chars", "problem_sentence_count",
    )
    pairs = [
        ("problem_length_words", "problem_words"),
        ("problem_length_chars", "problem_chars"),
        ("solution_length_words", "solution_words"),
        ("solution_length_chars", "solution_chars"),
        ("problem_sentence_count", "problem_sentences"),
    ]
    stale = None
    for stored, fresh in pairs:
        term = F.coalesce(F.col(stored) != F.col(fresh), F.lit(False))
        stale = term if stale is None else stale | term
    return out.select(
        "problem_id", "problem_words", "problem_chars", "solution_words", "solution_chars",
        "problem_sentences", stale.alias("stale"),
    )


def assign_split(problems: DataFrame, **split_args) -> DataFrame:
    return problems.select("problem_id", "year", S.assign_split("year", **split_args).alias("split_name"))


def split_counts(problems: DataFrame, **split_args) -> DataFrame:
    """Rows per split plus an ``all`` row, as the snapshot manifest reports them."""
    with_split = problems.select("year", S.assign_split("year", **split_args).alias("split_name"))
    per_split = with_split.groupBy("split_name").agg(
        F.count(F.lit(1)).alias("problems"), F.min("year").alias("min_year"), F.max("year").alias("max_year")
    )
    total = with_split.agg(
        F.lit("all").alias("split_name"),
        F.count(F.lit(1)).alias("problems"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )
    return per_split.unionByName(total)
