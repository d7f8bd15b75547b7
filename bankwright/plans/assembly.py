"""Paper assembly jobs: requests, candidate pools, exact selection and the paper store."""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import assembly as A
from ..operators import ingest as I
from ..operators import merge as M
from ..operators import paperaudit
from ..operators import registry as R
from ..operators.common import broadcast_if_small, ranked
from ..session import scratch_path, ship_package
from ..sources.tables import Tables
from . import ingest as IP


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return A.effective_requests(t.paper_requests, t.model_registry)


def effective_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request that counts per paper name, and the model run it uses."""
    return _requests(spark, tables_dir).drop("topic_bounds", "requested_at")


def topic_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum and maximum count per topic of each effective request."""
    t = Tables(spark, tables_dir)
    return A.topic_bounds(A.effective_requests(t.paper_requests, t.model_registry))


def candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's candidates with rate, difficulty, weight and minutes.

    Problems meet their scores once per filter and run; only then are they
    listed for every request, so no task sorts a row per request.
    """
    t = Tables(spark, tables_dir)
    requests = A.with_pool(_requests(spark, tables_dir))
    shared = A.candidates(A.pools(requests), t.bank_problems, t.model_scores)
    names = broadcast_if_small(requests.select("name", "pool"))
    listed = shared.withColumnRenamed("name", "pool").join(names, "pool")
    return listed.select("name", *[c for c in shared.columns if c != "name"])


def pool_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates per request before pruning, and whether they reach the paper size."""
    requests = _requests(spark, tables_dir)
    return A.pool_sizes(requests, Tables(spark, tables_dir).bank_problems)


def technique_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates sharing one ordered techniques list, per request."""
    return A.technique_groups(_requests(spark, tables_dir), Tables(spark, tables_dir).bank_problems)


def _assembled(spark: SparkSession, tables_dir: str, problems: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Items and summary of every request, from the stored bank or the given one.

    Candidates are made once per filter and run, however many requests share
    them.  They feed pool sizes, bounds, pruning and the item details, so they
    are written once under the checkpoint folder and read back.
    """
    ship_package(spark)
    requests = A.with_pool(_requests(spark, tables_dir))
    path = scratch_path(spark, "paper-assembly")
    t = Tables(spark, tables_dir)
    problems = t.bank_problems if problems is None else problems
    A.candidates(A.pools(requests), problems, t.model_scores).write.parquet(os.path.join(path, "candidates"))
    cands = spark.read.parquet(os.path.join(path, "candidates"))
    return A.assemble(requests, cands, A.topic_bounds(requests), path)


def assemble_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered items of every request's paper."""
    items, _ = _assembled(spark, tables_dir)
    return items.drop("techniques")


def paper_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, pool size, objective value and chosen ids of every request."""
    _, summary = _assembled(spark, tables_dir)
    return summary.select(
        "name", "status", "source_problem_count", "objective_value", "problem_ids", "total_minutes",
        "unscored_items", "ignored_topics", "objective_name",
    )


def empty_store(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """An empty paper store (headers, items) for a first assembly."""
    return spark.createDataFrame([], A.HEADER_SCHEMA), spark.createDataFrame([], A.ITEM_SCHEMA)


def assemble_and_store(
    spark: SparkSession,
    tables_dir: str,
    store: tuple[DataFrame, DataFrame] | None = None,
    out_dir: str | None = None,
    now: datetime | None = None,
) -> dict[str, str]:
    """Assemble every request and write the updated paper store.

    ``store`` holds the current headers and items; without it the store
    starts empty.  The new store is written under ``out_dir`` (default: a
    fresh folder under the shared checkpoint root), never over the one being
    read.  Items are written before headers, so a header never points at
    missing items.  New papers are created ``now``, by default when they
    were requested.
    """
    headers, items = store or empty_store(spark)
    new_items, summary = _assembled(spark, tables_dir)
    out_dir = out_dir or scratch_path(spark, "paper-store")
    paths = {k: os.path.join(out_dir, k) for k in ("summary", "items", "headers")}
    summary.write.parquet(paths["summary"])
    summary = spark.read.parquet(paths["summary"])
    if now:
        summary = summary.withColumn("requested_at", F.lit(now))
    new_items = new_items.join(summary.select("name"), "name", "left_semi")
    merged_headers, merged_items = A.store_papers(headers, items, summary, new_items)
    merged_items.write.parquet(paths["items"])
    merged_headers.write.parquet(paths["headers"])
    return paths


def update_paper_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored papers after every request is assembled, one row each, with what happened to it.

    Papers that were not stored are ``created``, stored ones that were
    assembled again are ``updated`` with new items, and all others are
    ``kept`` as they were, also when their request failed.
    """
    t = Tables(spark, tables_dir)
    paths = assemble_and_store(spark, tables_dir, (t.bank_papers, t.bank_paper_items), now=datetime.now(UTC))
    headers, items, summary = (spark.read.parquet(paths[k]) for k in ("headers", "items", "summary"))
    done = summary.where("status = 'assembled'").select("name", F.lit("updated").alias("_done"))
    in_order = F.array_sort(F.collect_list(F.struct("order_index", "problem_id")))
    ids = items.groupBy("name").agg(in_order.getField("problem_id").alias("_ids"))
    return headers.join(done, "name", "left").join(ids, "name", "left").select(
        "name", F.when(F.col("created"), "created").otherwise(F.coalesce("_done", F.lit("kept"))).alias("change"),
        "solver_name", "objective_name", "status", "requested_problem_count", "time_limit_minutes",
        F.col("source_problem_count").cast("long").alias("source_problem_count"), "objective_value", "run_name",
        "created_at", F.coalesce("_ids", F.array().cast("array<string>")).alias("problem_ids"),
    )


def rescore_papers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored papers as the latest model run rates them: new predictions, value, time and order.

    The items with their new values and places, and then the papers, are
    written to a new location; nothing is assembled again.
    """
    t = Tables(spark, tables_dir)
    latest = R.latest_model_run(t.model_registry).first()
    run = latest.run_name if latest else None
    out_dir = out_dir or scratch_path(spark, "rescored-papers")
    items, papers = (os.path.join(out_dir, name) for name in ("items", "papers"))
    A.rescored_items(t.bank_papers, t.bank_paper_items, t.bank_problems, t.model_scores, run).write.parquet(items)
    A.rescored_papers(t.bank_papers, spark.read.parquet(items), run).write.parquet(papers)
    return spark.read.parquet(papers)


def crawl_to_papers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the bank up to date with all crawled pages and tag edits, then assemble every request from it.

    The refreshed bank and the log of rejected pages are written to a new
    location.  ``is_new`` marks problems that the stored bank did not have.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or scratch_path(spark, "crawl-to-papers")
    extracted = IP.written_extraction(spark, tables_dir)
    outcomes = I.page_outcomes(t.fetch_attempts, I.archived_extraction(extracted), t.contest_catalog)
    I.issue_log(outcomes).write.parquet(os.path.join(out_dir, "issues"))
    newest = I.problem_records(I.with_texts(I.newest_pages(outcomes), extracted), t.contest_catalog)
    bank = I.upsert_problems(t.bank_problems, newest, newest_by=None).drop("created")
    stamp = t.problem_tags.agg(F.max("tagged_at")).first()[0]
    M.merge_tags_into_bank(bank, t.problem_tags, stamp).write.parquet(os.path.join(out_dir, "bank_problems"))
    bank = spark.read.parquet(os.path.join(out_dir, "bank_problems"))
    items, _ = _assembled(spark, tables_dir, bank)
    stored = t.bank_problems.select("problem_id", F.lit(False).alias("_new"))
    joined = items.join(stored, "problem_id", "left")
    return joined.select(
        "name", "order_index", "problem_id", "weight", "difficulty", "rate", "minutes", "primary_topic",
        F.coalesce("_new", F.lit(True)).alias("is_new"),
    )


def paper_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule that a stored paper breaks."""
    t = Tables(spark, tables_dir)
    return paperaudit.paper_audit(t.bank_papers, t.bank_paper_items, t.bank_problems)


def list_papers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored papers, newest first."""
    by_month = Tables(spark, tables_dir).bank_papers.withColumn("_month", F.date_trunc("month", "created_at"))
    listed = ranked(by_month, [("_month", False), ("created_at", False), ("name", True)])
    return listed.select(
        "position", "name", "solver_name", "objective_name", "requested_problem_count", "time_limit_minutes",
        "objective_value", "status", "created_at",
    )


def paper_detail(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """One stored paper by name with its constraints and ordered items, problem text included.

    Without a name, the newest paper is shown.  An unknown name gives no row.
    """
    t = Tables(spark, tables_dir)
    if name is None:
        name = t.bank_papers.agg(F.max_by("name", F.struct("created_at", "name"))).first()[0]
    header = t.bank_papers.where(F.col("name") == F.lit(name))
    its = t.bank_paper_items.where(F.col("name") == F.lit(name)).join(
        t.bank_problems.select("problem_id", "problem_text", "has_diagram"), "problem_id", "left"
    )
    nested = its.groupBy("name").agg(
        F.array_sort(F.collect_list(F.struct(
            "order_index", "problem_id", "problem_text", "has_diagram", "predicted_solve_rate",
            "predicted_difficulty", "estimated_solve_minutes", "primary_topic", "techniques",
        ))).alias("items")
    )
    return header.join(nested, "name", "left").select(
        "name", "solver_name", "objective_name", "objective_value",
        F.col("constraint_config_json").alias("constraints"),
        F.coalesce(F.col("items"), F.array().cast(nested.schema["items"].dataType)).alias("items"),
    )


LIST_PAPERS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, name)::INT AS position, name, solver_name, objective_name,
       requested_problem_count, time_limit_minutes, objective_value, status, created_at
FROM bank_papers
"""

# Reference SQL (DuckDB dialect) for the deterministic jobs above.


def _nn(x: str) -> str:
    """NaN as NULL (every NaN bit pattern)."""
    return f"CASE WHEN isfinite({x}) OR isinf({x}) THEN {x} END"


_EFFECTIVE_CTE = """
r AS (
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY name) AS requests,
           row_number() OVER (PARTITION BY name ORDER BY requested_at DESC, n_problems DESC,
                              time_limit_minutes DESC) AS rn
    FROM paper_requests) WHERE rn = 1),
latest AS (SELECT run_name FROM model_registry ORDER BY created_at DESC, run_name DESC LIMIT 1),
e AS (
  SELECT name, n_problems::INT AS n_problems, time_limit_minutes::INT AS time_limit_minutes, contest_type,
         year::INT AS year, coalesce(run_name, (SELECT run_name FROM latest)) AS run_used, requests, topic_bounds
  FROM r)
"""

EFFECTIVE_REQUESTS_SQL = f"""
WITH {_EFFECTIVE_CTE}
SELECT name, n_problems, time_limit_minutes, contest_type, year, run_used,
       coalesce(run_used IN (SELECT run_name FROM model_registry), false) AS run_known, requests
FROM e
"""

TOPIC_BOUNDS_SQL = f"""
WITH {_EFFECTIVE_CTE},
j AS (SELECT name, try_cast(topic_bounds AS JSON) AS b FROM e),
o AS (SELECT name, b FROM j WHERE json_type(b) = 'OBJECT')
SELECT name, t.key AS topic,
       trunc(try_cast(trim(json_extract_string(t.value, '$.min')) AS DOUBLE))::INT AS min_count,
       trunc(try_cast(trim(json_extract_string(t.value, '$.max')) AS DOUBLE))::INT AS max_count
FROM o, json_each(o.b) t
"""

_POOL_CTE = f"""
{_EFFECTIVE_CTE},
pool AS (
  SELECT e.name, e.run_used, p.problem_id, p.difficulty_estimate, p.estimated_solve_minutes,
         p.problem_length_words, p.primary_topic, p.techniques
  FROM e JOIN bank_problems p
    ON (coalesce(e.contest_type, '') = '' OR p.contest_type = e.contest_type)
   AND (coalesce(e.year, 0) = 0 OR p.year = e.year))
"""

CANDIDATES_SQL = f"""
WITH {_POOL_CTE},
ls AS (
  SELECT * FROM (
    SELECT run_name, problem_id, predicted_solve_rate, predicted_difficulty,
           row_number() OVER (PARTITION BY run_name, problem_id
                              ORDER BY created_at DESC, {_nn('predicted_solve_rate')} DESC NULLS LAST) AS rn
    FROM model_scores) WHERE rn = 1),
j AS (
  SELECT pool.*, ls.problem_id IS NOT NULL AS scored,
         CASE WHEN ls.problem_id IS NOT NULL THEN coalesce({_nn('ls.predicted_solve_rate')}, 0.0) END AS rate,
         {_nn('ls.predicted_difficulty')} AS pdiff
  FROM pool LEFT JOIN ls ON ls.run_name = pool.run_used AND ls.problem_id = pool.problem_id),
d AS (
  SELECT *, coalesce(pdiff, CASE WHEN scored THEN printf('%.4f', 1.0 - rate)::DOUBLE END,
                     difficulty_estimate, 0.0) AS difficulty
  FROM j)
SELECT name, problem_id, rate, difficulty,
       CASE WHEN rate IS NOT NULL THEN rate * (1.0 - rate)
            ELSE 1.0 - abs(least(greatest(difficulty / 7.0, 0.0), 1.0) - 0.5) END AS weight,
       CASE WHEN estimated_solve_minutes IS NULL OR estimated_solve_minutes = 0
            THEN greatest(coalesce(problem_length_words, 0) / 18.0, 2.0) ELSE estimated_solve_minutes END AS minutes,
       primary_topic, coalesce(techniques, []::VARCHAR[]) AS techniques
FROM d
"""

POOL_SIZES_SQL = f"""
WITH {_POOL_CTE},
c AS (SELECT name, count(*) AS n FROM pool GROUP BY name)
SELECT e.name, coalesce(c.n, 0)::BIGINT AS source_problem_count, coalesce(c.n, 0) >= e.n_problems AS enough
FROM e LEFT JOIN c USING (name)
"""

TECHNIQUE_GROUPS_SQL = f"""
WITH {_POOL_CTE}
SELECT name, techniques, count(*)::BIGINT AS members, list_sort(list(problem_id)) AS problem_ids
FROM pool WHERE len(techniques) > 0
GROUP BY name, techniques HAVING count(*) >= 2
"""

RESCORE_PAPERS_SQL = f"""
WITH run AS (SELECT max(run_name) AS run_used FROM (SELECT run_name FROM model_registry ORDER BY created_at DESC, run_name DESC LIMIT 1)),
ls AS (
  SELECT problem_id, predicted_solve_rate, predicted_difficulty FROM (
    SELECT *, row_number() OVER (PARTITION BY problem_id ORDER BY created_at DESC, {_nn('predicted_solve_rate')} DESC NULLS LAST) AS rn
    FROM model_scores WHERE run_name = (SELECT run_used FROM run)) WHERE rn = 1),
j AS (
  SELECT i.name, i.order_index, i.problem_id, p.problem_id IS NOT NULL AS rated, p.difficulty_estimate,
         p.estimated_solve_minutes AS stored_minutes, p.problem_length_words,
         CASE WHEN ls.problem_id IS NOT NULL THEN coalesce({_nn('ls.predicted_solve_rate')}, 0.0) END AS rate,
         {_nn('ls.predicted_difficulty')} AS pdiff
  FROM bank_paper_items i LEFT JOIN bank_problems p USING (problem_id) LEFT JOIN ls ON ls.problem_id = p.problem_id),
d AS (
  SELECT *, coalesce(pdiff, printf('%.4f', 1.0 - rate)::DOUBLE, difficulty_estimate, 0.0) AS difficulty,
         CASE WHEN coalesce(stored_minutes, 0) = 0 THEN greatest(coalesce(problem_length_words, 0) / 18.0, 2.0)
              ELSE stored_minutes END AS minutes
  FROM j),
t AS (
  SELECT name, round(sum(CASE WHEN rate IS NOT NULL THEN rate * (1.0 - rate)
                        ELSE 1.0 - abs(least(greatest(difficulty / 7.0, 0.0), 1.0) - 0.5) END) FILTER (rated), 9) AS weight,
         round(sum(minutes) FILTER (rated), 9) AS minutes,
         count(*) FILTER (rated AND rate IS NULL) AS unscored, count(*) FILTER (NOT rated) AS lost,
         list(problem_id ORDER BY difficulty, problem_id, order_index) FILTER (rated) AS now,
         list(problem_id ORDER BY order_index, problem_id) FILTER (rated) AS before
  FROM d GROUP BY name)
SELECT name, run_used, objective_value AS previous_value, coalesce(weight, 0.0) AS objective_value,
       coalesce(minutes, 0.0) AS total_minutes, round(coalesce(minutes, 0.0), 6) > time_limit_minutes AS over_time,
       coalesce(unscored, 0)::INT AS unscored_items, coalesce(lost, 0)::INT AS lost_items, coalesce(now, []) AS problem_ids,
       coalesce(now <> before, false) AS reordered
FROM bank_papers LEFT JOIN t USING (name), run
"""
