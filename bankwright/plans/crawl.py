"""Crawl-log jobs: frontier, fetch outcomes, run status and archive audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import crawl as C
from ..sources.tables import Tables


def run_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final status of each crawl run."""
    return C.run_status(Tables(spark, tables_dir).crawl_runs)


def page_frontier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages each crawl run's arguments call for."""
    t = Tables(spark, tables_dir)
    return C.page_frontier(t.crawl_runs, t.contest_catalog)


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTTP outcome of each (run, page) from the attempt log."""
    return C.fetch_outcomes(Tables(spark, tables_dir).fetch_attempts)


def run_fetch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run page and contest counts from the attempt log."""
    t = Tables(spark, tables_dir)
    return C.run_fetch_counts(t.fetch_attempts, t.crawl_runs)


def frontier_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned against tried pages per crawl run."""
    t = Tables(spark, tables_dir)
    return C.frontier_coverage(t.crawl_runs, t.contest_catalog, t.fetch_attempts)


def latest_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest archived page per URL."""
    return C.latest_pages(Tables(spark, tables_dir).wiki_pages.select("url", "page_id", "run_key", "fetched_at"))


def archive_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages archived more than once for one run, URL and time."""
    return C.archive_duplicates(Tables(spark, tables_dir).wiki_pages)


def page_archive_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run, contest and number recovered from archive paths."""
    return C.page_archive_paths(Tables(spark, tables_dir).wiki_pages.select("page_id", "run_key", "url", "snapshot_path"))


def refresh_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bank problems fetched again since they were last scraped."""
    t = Tables(spark, tables_dir)
    return C.refresh_candidates(t.bank_problems, t.wiki_pages)


def classify_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Created or updated, per problem key in the archive."""
    t = Tables(spark, tables_dir)
    return C.classify_changes(t.wiki_pages.select("url"), t.bank_problems)


def upsert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of a merge of the archive's problem keys into the bank."""
    t = Tables(spark, tables_dir)
    return C.upsert_counts(t.wiki_pages.select("url"), t.bank_problems)


# Reference SQL (DuckDB dialect) for the jobs above.

RUN_STATUS_SQL = """
SELECT run_key,
       CASE WHEN stop_reason = 'interrupted' THEN 'interrupted'
            WHEN starts_with(stop_reason, 'error') THEN 'failed'
            WHEN ended_at IS NOT NULL THEN 'completed' ELSE 'running' END AS status,
       started_at, ended_at AS completed_at
FROM crawl_runs
"""

_FRONTIER_CTE = """
years AS (
  SELECT run_key, unnest(CASE
      WHEN test_mode THEN [2023]
      WHEN years_arg IS NULL THEN range(2010, 2025)
      WHEN regexp_full_match(years_arg, '[0-9]+') THEN [years_arg::INT]
      WHEN regexp_full_match(years_arg, '[0-9]+-[0-9]+')
        THEN range(split_part(years_arg, '-', 1)::INT, split_part(years_arg, '-', 2)::INT + 1)
      ELSE [] END) AS year,
    CASE WHEN test_mode THEN 'AMC_10A' ELSE replace(upper(contest_filter), ' ', '_') END AS tf
  FROM crawl_runs),
contests AS (
  SELECT y.run_key, y.year, c.contest_type, c.problems,
         CASE WHEN y.year = 2021 AND c.contest_type IN ('AMC_8','AMC_10A','AMC_10B','AMC_12A','AMC_12B')
              THEN '2021_Fall_' || c.contest_type ELSE y.year::VARCHAR || '_' || c.contest_type END AS contest_key
  FROM years y JOIN contest_catalog c ON y.tf IS NULL OR y.tf = c.contest_type),
frontier AS (
  SELECT DISTINCT run_key, contest_key, contest_key || '_P' || n::VARCHAR AS problem_key,
         'https://wiki.example.org/index.php/' || contest_key || '_Problems/Problem_' || n::VARCHAR AS url,
         year::INT AS year, contest_type, n::INT AS problem_number
  FROM (SELECT *, unnest(range(1, problems + 1)) AS n FROM contests))
"""

PAGE_FRONTIER_SQL = f"WITH {_FRONTIER_CTE} SELECT * FROM frontier"

_OUTCOMES_CTE = """
a AS (SELECT DISTINCT run_key, url, attempt, status_code, error FROM fetch_attempts),
d AS (SELECT run_key, url, min(CASE WHEN status_code IN (200, 404) THEN attempt END) AS dec,
             count(DISTINCT attempt)::INT AS attempts,
             bool_or(attempt = 3 AND status_code IS NULL) AS third_failed,
             max(CASE WHEN attempt = 3 AND status_code IS NULL THEN error END) AS third_error
      FROM a GROUP BY run_key, url),
o AS (SELECT d.run_key, d.url, a.status_code AS http_status,
             CASE WHEN a.status_code = 200 THEN NULL WHEN a.status_code = 404 THEN 'http_404'
                  WHEN d.third_failed THEN d.third_error ELSE 'request_failed' END AS error,
             d.attempts, coalesce(a.status_code = 200, false) AS fetched
      FROM d LEFT JOIN a ON a.run_key = d.run_key AND a.url = d.url AND a.attempt = d.dec)
"""

FETCH_OUTCOMES_SQL = f"WITH {_OUTCOMES_CTE} SELECT run_key, url, http_status, error, attempts, fetched FROM o"

RUN_FETCH_COUNTS_SQL = f"""
WITH {_OUTCOMES_CTE},
r AS (SELECT run_key, count(*) AS seen, count(*) FILTER (WHERE fetched) AS ok,
             count(*) FILTER (WHERE NOT fetched) AS bad,
             count(DISTINCT regexp_extract(url, '/index\\.php/(.+?)_Problems/', 1)) AS ct
      FROM o GROUP BY run_key)
SELECT c.run_key, coalesce(seen, 0)::BIGINT AS pages_seen, coalesce(ok, 0)::BIGINT AS pages_fetched,
       coalesce(bad, 0)::BIGINT AS pages_failed, coalesce(ct, 0)::BIGINT AS contests_touched
FROM crawl_runs c LEFT JOIN r USING (run_key)
"""

FRONTIER_COVERAGE_SQL = f"""
WITH {_FRONTIER_CTE},
t AS (SELECT DISTINCT run_key, url FROM fetch_attempts),
p AS (SELECT run_key, count(*) AS planned,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM t WHERE t.run_key = f.run_key AND t.url = f.url)) AS tried
      FROM frontier f GROUP BY run_key),
u AS (SELECT run_key, count(*) AS unplanned FROM t
      WHERE NOT EXISTS (SELECT 1 FROM frontier f WHERE f.run_key = t.run_key AND f.url = t.url) GROUP BY run_key)
SELECT c.run_key, coalesce(planned, 0)::BIGINT AS planned, coalesce(tried, 0)::BIGINT AS tried,
       (coalesce(planned, 0) - coalesce(tried, 0))::BIGINT AS untried, coalesce(unplanned, 0)::BIGINT AS unplanned
FROM crawl_runs c LEFT JOIN p USING (run_key) LEFT JOIN u USING (run_key)
"""

LATEST_PAGES_SQL = """
SELECT url, page_id, run_key, fetched_at, copies FROM (
  SELECT url, page_id, run_key, fetched_at, count(*) OVER (PARTITION BY url) AS copies,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM wiki_pages) WHERE rn = 1
"""

ARCHIVE_DUPLICATES_SQL = """
SELECT run_key, url, fetched_at, count(*) AS copies, count(DISTINCT html) AS distinct_html, min(page_id) AS keep_page_id
FROM wiki_pages GROUP BY run_key, url, fetched_at HAVING count(*) > 1
"""

PAGE_ARCHIVE_PATHS_SQL = r"""
WITH p AS (
  SELECT page_id, run_key, url,
         regexp_extract(snapshot_path, '^data/raw_pages/([^/]+)/([^/]+)/problem_([0-9]+)\.html$', 1) AS path_run_key,
         regexp_extract(snapshot_path, '^data/raw_pages/([^/]+)/([^/]+)/problem_([0-9]+)\.html$', 2) AS path_contest_key,
         regexp_extract(snapshot_path, '^data/raw_pages/([^/]+)/([^/]+)/problem_([0-9]+)\.html$', 3)::INT AS path_problem_number
  FROM wiki_pages
  WHERE regexp_full_match(snapshot_path, 'data/raw_pages/([^/]+)/([^/]+)/problem_([0-9]+)\.html'))
SELECT page_id, path_run_key, path_contest_key, path_problem_number,
       coalesce(path_run_key = run_key AND ends_with(url, '/' || path_contest_key || '_Problems/Problem_'
                || path_problem_number::VARCHAR), false) AS consistent
FROM p
"""

REFRESH_CANDIDATES_SQL = """
SELECT p.problem_id, p.last_scraped_at, max(w.fetched_at) AS latest_fetch, count(*) AS fetches,
       count(*) FILTER (WHERE w.fetched_at > p.last_scraped_at) AS newer_fetches
FROM bank_problems p JOIN wiki_pages w USING (url)
GROUP BY p.problem_id, p.last_scraped_at
HAVING count(*) FILTER (WHERE w.fetched_at > p.last_scraped_at) > 0
"""

_ARCHIVE_KEYS_CTE = r"""
k AS (SELECT DISTINCT regexp_extract(url, '^.*/index\.php/(.+)_Problems/Problem_([0-9]+)$', 1) || '_P'
                      || regexp_extract(url, '^.*/index\.php/(.+)_Problems/Problem_([0-9]+)$', 2) AS problem_key
      FROM wiki_pages WHERE regexp_full_match(url, '.*/index\.php/(.+)_Problems/Problem_([0-9]+)'))
"""

CLASSIFY_CHANGES_SQL = f"""
WITH {_ARCHIVE_KEYS_CTE}
SELECT problem_key, CASE WHEN problem_key IN (SELECT problem_id FROM bank_problems) THEN 'updated' ELSE 'created' END AS change
FROM k
"""

UPSERT_COUNTS_SQL = f"""
WITH {_ARCHIVE_KEYS_CTE},
c AS (SELECT problem_key, problem_key IN (SELECT problem_id FROM bank_problems) AS known FROM k)
SELECT count(*)::BIGINT AS processed, count(*) FILTER (WHERE NOT known)::BIGINT AS created,
       count(*) FILTER (WHERE known)::BIGINT AS updated,
       ((SELECT count(DISTINCT problem_id) FROM bank_problems) + count(*) FILTER (WHERE NOT known))::BIGINT AS bank_after
FROM c
"""
