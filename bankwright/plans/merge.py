"""Keyed merges and data-quality audits as jobs over a tables folder."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import crawl as C
from ..operators import merge as M
from ..operators import quality as Q
from ..sources.tables import Tables


def _now(now):
    return now if now is not None else _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0)


def merged_contests(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """The contest table after merging every contest the crawl runs touch (full row layout)."""
    t = Tables(spark, tables_dir)
    batch = M.frontier_contest_batch(C.frontier_contests(t.crawl_runs, t.contest_catalog))
    return M.upsert_contests(t.bank_contests, batch, _now(now))


def upsert_contests(spark: SparkSession, tables_dir: str, now=None) -> DataFrame:
    """Merged contest rows with a created flag."""
    return merged_contests(spark, tables_dir, now).select(
        "contest_key", "contest_type", "year", "variant", "num_problems", "source", "created"
    )


def write_merged_contests(spark: SparkSession, tables_dir: str, out_path: str, now=None) -> str:
    """Write the merged contest table to a new location and return it."""
    merged_contests(spark, tables_dir, now).drop("created").write.mode("errorifexists").parquet(out_path)
    return out_path


def apply_problem_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank problems with editors' newest tag values applied."""
    t = Tables(spark, tables_dir)
    return M.apply_problem_tags(t.bank_problems, t.problem_tags)


def write_tagged_bank(spark: SparkSession, tables_dir: str, out_path: str, quarantine_path: str, now=None) -> str:
    """Write the tagged bank to a new location, and unknown-problem edits to a quarantine folder."""
    t = Tables(spark, tables_dir)
    M.unknown_problem_edits(t.problem_tags, t.bank_problems).write.mode("errorifexists").parquet(quarantine_path)
    M.merge_tags_into_bank(t.bank_problems, t.problem_tags, _now(now)).write.mode("errorifexists").parquet(out_path)
    return out_path


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key breaking a schema rule of the stored bank."""
    t = Tables(spark, tables_dir)
    return Q.constraint_violations(t.bank_problems, t.bank_contests)


def catalog_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored contests disagreeing with the contest catalog."""
    t = Tables(spark, tables_dir)
    return Q.catalog_mismatches(t.bank_contests, t.contest_catalog)


def orphan_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag edits and predictions naming problems missing from the bank."""
    t = Tables(spark, tables_dir)
    return Q.orphan_references(t.problem_tags, t.model_scores, t.bank_problems)


# Reference SQL (DuckDB dialect) for the jobs above.

UPSERT_CONTESTS_SQL = """
WITH years AS (
  SELECT run_key, unnest(CASE
      WHEN test_mode THEN [2023]
      WHEN years_arg IS NULL THEN range(2010, 2025)
      WHEN regexp_full_match(years_arg, '[0-9]+') THEN [years_arg::INT]
      WHEN regexp_full_match(years_arg, '[0-9]+-[0-9]+')
        THEN range(split_part(years_arg, '-', 1)::INT, split_part(years_arg, '-', 2)::INT + 1)
      ELSE [] END) AS year,
    CASE WHEN test_mode THEN 'AMC_10A' ELSE replace(upper(contest_filter), ' ', '_') END AS tf
  FROM crawl_runs),
b AS (
  SELECT DISTINCT
    CASE WHEN y.year = 2021 AND c.contest_type IN ('AMC_8','AMC_10A','AMC_10B','AMC_12A','AMC_12B')
         THEN '2021_Fall_' || c.contest_type ELSE y.year::VARCHAR || '_' || c.contest_type END AS contest_key,
    c.contest_type, y.year::INT AS year,
    CASE WHEN y.year = 2021 AND c.contest_type IN ('AMC_8','AMC_10A','AMC_10B','AMC_12A','AMC_12B') THEN 'FALL' END AS variant,
    c.problems AS num_problems
  FROM years y JOIN contest_catalog c ON y.tf IS NULL OR y.tf = c.contest_type)
SELECT coalesce(b.contest_key, s.contest_key) AS contest_key,
       CASE WHEN b.contest_key IS NOT NULL THEN b.contest_type ELSE s.contest_type END AS contest_type,
       CASE WHEN b.contest_key IS NOT NULL THEN b.year ELSE s.year END AS year,
       CASE WHEN b.contest_key IS NOT NULL THEN b.variant ELSE s.variant END AS variant,
       CASE WHEN b.contest_key IS NOT NULL THEN b.num_problems ELSE s.num_problems END AS num_problems,
       CASE WHEN s.contest_key IS NULL THEN 'Contest Wiki' ELSE s.source END AS source,
       s.contest_key IS NULL AS created
FROM bank_contests s FULL OUTER JOIN b ON s.contest_key = b.contest_key
"""

APPLY_PROBLEM_TAGS_SQL = """
WITH e AS (
  SELECT t.problem_id, t.tagged_at, lower(trim(t.primary_topic)) AS primary_topic,
         list_transform(t.secondary_topics, lambda x: lower(trim(x))) AS secondary_topics, t.techniques
  FROM problem_tags t WHERE t.problem_id IN (SELECT problem_id FROM bank_problems)),
l AS (
  SELECT problem_id,
         arg_max(primary_topic, tagged_at) FILTER (WHERE primary_topic IS NOT NULL) AS pt,
         count(*) FILTER (WHERE primary_topic IS NOT NULL) AS npt,
         arg_max(secondary_topics, tagged_at) FILTER (WHERE secondary_topics IS NOT NULL) AS st,
         count(*) FILTER (WHERE secondary_topics IS NOT NULL) AS nst,
         arg_max(techniques, tagged_at) FILTER (WHERE techniques IS NOT NULL) AS tq,
         count(*) FILTER (WHERE techniques IS NOT NULL) AS ntq
  FROM e GROUP BY problem_id)
SELECT p.problem_id,
       CASE WHEN coalesce(npt, 0) > 0 THEN pt ELSE p.primary_topic END AS primary_topic,
       CASE WHEN coalesce(nst, 0) > 0 THEN st ELSE p.secondary_topics END AS secondary_topics,
       CASE WHEN coalesce(ntq, 0) > 0 THEN tq ELSE p.techniques END AS techniques,
       coalesce(npt, 0) + coalesce(nst, 0) + coalesce(ntq, 0) > 0 AS tagged
FROM bank_problems p LEFT JOIN l USING (problem_id)
"""

CONSTRAINT_VIOLATIONS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'bank_problems' AS table_name, 'unique_problem_id' AS rule, problem_id AS row_key
    FROM bank_problems WHERE problem_id IS NOT NULL GROUP BY problem_id HAVING count(*) > 1
  UNION ALL SELECT 'bank_problems', 'unique_url', url FROM bank_problems WHERE url IS NOT NULL GROUP BY url HAVING count(*) > 1
  UNION ALL SELECT 'bank_problems', 'unique_contest_number', concat_ws('|', contest_key, problem_number::VARCHAR)
    FROM bank_problems GROUP BY concat_ws('|', contest_key, problem_number::VARCHAR) HAVING count(*) > 1
  UNION ALL SELECT 'bank_problems', 'problem_number_positive', problem_id FROM bank_problems WHERE problem_number <= 0
  UNION ALL SELECT 'bank_problems', 'contest_fk', problem_id FROM bank_problems p
    WHERE NOT EXISTS (SELECT 1 FROM bank_contests c WHERE c.contest_key = p.contest_key)
  UNION ALL SELECT 'bank_problems', 'length', problem_id FROM bank_problems
    WHERE coalesce(length(problem_id) > 80, false) OR coalesce(length(url) > 255, false)
       OR coalesce(length(contest_type) > 32, false) OR coalesce(length(primary_topic) > 64, false)
  UNION ALL SELECT 'bank_contests', 'unique_contest_key', contest_key FROM bank_contests
    WHERE contest_key IS NOT NULL GROUP BY contest_key HAVING count(*) > 1
  UNION ALL SELECT 'bank_contests', 'length', contest_key FROM bank_contests
    WHERE coalesce(length(contest_key) > 64, false) OR coalesce(length(contest_type) > 32, false)
       OR coalesce(length(variant) > 16, false))
"""

CATALOG_MISMATCHES_SQL = """
SELECT b.contest_key, b.contest_type, b.num_problems, c.problems AS catalog_problems
FROM bank_contests b LEFT JOIN contest_catalog c USING (contest_type)
WHERE c.problems IS NULL OR b.num_problems IS DISTINCT FROM c.problems
"""

ORPHAN_TAGS_SQL = """
SELECT source, problem_id, count(*) AS rows FROM (
  SELECT 'problem_tags' AS source, problem_id FROM problem_tags
  UNION ALL SELECT 'model_scores', problem_id FROM model_scores)
WHERE problem_id NOT IN (SELECT problem_id FROM bank_problems WHERE problem_id IS NOT NULL)
GROUP BY source, problem_id
"""
