"""Page ingest jobs: extraction, page outcomes and logs, problem records and the bank merge."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import extract as X
from ..operators import ingest as I
from ..operators import merge as M
from ..operators import crawl as C
from ..session import scratch_path, ship_package
from ..sources.tables import Tables


def extracted_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every archived page parsed once (HTML dropped after the pass)."""
    ship_package(spark)
    pages = Tables(spark, tables_dir).wiki_pages.select(
        "page_id", "run_key", "url", "snapshot_path", "fetched_at", "html"
    )
    return X.extract_pages(pages)


def page_content_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each archived page has the wiki article container."""
    ship_package(spark)
    pages = Tables(spark, tables_dir).wiki_pages.select("page_id", "url", "html")
    return X.page_content_flag(X.extract_pages(pages))


# An independent statement of the container rule with regular expressions:
# drop comments, scripts and styles, then look for a div open tag whose class
# value (double-, single- or unquoted) splits on white space into a list that
# holds mw-parser-output.  It agrees with the parser on the page tables; the
# job itself uses the parser, which also copes with '>' inside attribute values.
PAGE_CONTENT_FLAG_SQL = r"""
WITH s AS (
  SELECT page_id, url,
    regexp_replace(regexp_replace(regexp_replace(coalesce(html, ''),
      '(?s)<!--.*?(-->|$)', ' ', 'g'),
      '(?is)<script\b.*?(</script\s*>|$)', ' ', 'g'),
      '(?is)<style\b.*?(</style\s*>|$)', ' ', 'g') AS h
  FROM wiki_pages),
d AS (
  SELECT page_id, url, regexp_extract_all(h, '(?i)<div(\s[^>]*)?>', 1) AS tags FROM s)
SELECT page_id, url,
  coalesce(list_bool_or(list_transform(tags, lambda t: list_contains(string_split_regex(trim(coalesce(
      nullif(regexp_extract(t, '(?i)(?:^|\s)class\s*=\s*"([^"]*)"', 1), ''),
      nullif(regexp_extract(t, '(?i)(?:^|\s)class\s*=\s*''([^'']*)''', 1), ''),
      regexp_extract(t, '(?i)(?:^|\s)class\s*=\s*([^\s"''>]+)', 1))), '\s+'), 'mw-parser-output'))),
    false) AS has_content
FROM d
"""


def page_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problem, first solution and full container text of each page."""
    return X.page_sections(extracted_pages(spark, tables_dir))


def has_diagram_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages whose problem section holds a figure rather than only formula images."""
    return X.has_diagram_flag(extracted_pages(spark, tables_dir))


def answer_choices_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (A)..(E) answer-choice span of each page."""
    return X.answer_choices_extract(extracted_pages(spark, tables_dir))


def _outcomes(spark: SparkSession, tables_dir: str, extracted: DataFrame | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    extracted = extracted if extracted is not None else extracted_pages(spark, tables_dir)
    return I.page_outcomes(t.fetch_attempts, I.archived_extraction(extracted), t.contest_catalog)


def page_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted or rejected, with the first failure reason, per tried page."""
    return _outcomes(spark, tables_dir).select(
        "run_key", "url", "problem_key", "http_status", "accepted", "failure_reason",
        "extracted_problem_text", "extracted_solution_text", "snapshot_path", "page_id", "fetched_at",
    )


def raw_page_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per tried page."""
    return I.raw_page_log(_outcomes(spark, tables_dir))


def issue_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of rejected pages and missing-solution warnings of accepted ones."""
    return I.issue_log(_outcomes(spark, tables_dir))


def written_extraction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The page pass written once under the checkpoint folder and read back."""
    return X.write_extraction(extracted_pages(spark, tables_dir), scratch_path(spark, "extracted-pages"))


def newest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The problem row of each problem's newest accepted page; only these pages' texts are moved."""
    extracted = written_extraction(spark, tables_dir)
    pages = I.newest_pages(_outcomes(spark, tables_dir, extracted))
    return I.problem_records(I.with_texts(pages, extracted), Tables(spark, tables_dir).contest_catalog)


def problem_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18-field problem row of each accepted page."""
    extracted = written_extraction(spark, tables_dir)
    pages = _outcomes(spark, tables_dir, extracted).where("accepted")
    return I.problem_records(I.with_texts(pages, extracted), Tables(spark, tables_dir).contest_catalog).select(*I.RECORD_COLUMNS)


def upsert_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bank after merging the newest accepted record of each problem."""
    return I.upsert_problems(Tables(spark, tables_dir).bank_problems, newest_records(spark, tables_dir))


def problem_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each problem's wiki text changed over all crawls."""
    return X.problem_revisions(written_extraction(spark, tables_dir))


def missing_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the next crawl has to fetch: problems asked for that no run and not the bank has, and why."""
    t = Tables(spark, tables_dir)
    # Outcomes are read for what was accepted and for what was tried.
    path = scratch_path(spark, "page-outcomes")
    page_outcomes(spark, tables_dir).select("run_key", "url", "problem_key", "accepted", "failure_reason").write.parquet(path)
    return I.missing_problems(C.page_frontier(t.crawl_runs, t.contest_catalog), spark.read.parquet(path), t.crawl_runs, t.bank_problems)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status, contest and page counts per crawl run."""
    t = Tables(spark, tables_dir)
    path = scratch_path(spark, "page-outcomes")
    page_outcomes(spark, tables_dir).write.parquet(path)
    outcomes = spark.read.parquet(path)
    return I.run_summary(t.crawl_runs, t.contest_catalog, outcomes, I.change_kinds(outcomes, t.bank_problems))


def ingest_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None, now=None) -> dict[str, str]:
    """The whole ingest job; writes every output as Parquet and returns their paths.

    Pages are parsed once and the extraction is written first, so later
    stages read it back instead of re-parsing, and a lost executor costs at
    most a re-read.  Outputs: extracted pages, page outcomes, page log, issues, problem
    records, merged bank (partitioned by contest type), merged contests and
    run summaries.  ``out_dir`` defaults to a fresh folder under the shared
    checkpoint root.
    """
    t = Tables(spark, tables_dir)
    out_dir = out_dir or scratch_path(spark, "page-ingest")
    paths = {name: os.path.join(out_dir, name) for name in (
        "extracted", "outcomes", "page_log", "issues", "records", "bank_problems", "bank_contests", "run_summary")}

    extracted = X.write_extraction(extracted_pages(spark, tables_dir), paths["extracted"])
    I.page_outcomes(t.fetch_attempts, I.archived_extraction(extracted), t.contest_catalog).write.parquet(paths["outcomes"])
    outcomes = spark.read.parquet(paths["outcomes"])

    I.raw_page_log(outcomes).write.parquet(paths["page_log"])
    I.issue_log(outcomes, t.crawl_runs).write.parquet(paths["issues"])
    records = I.problem_records(I.with_texts(outcomes.where("accepted"), extracted), t.contest_catalog)
    records.write.parquet(paths["records"])
    newest = I.newest_pages(outcomes).select("page_id", F.col("problem_key").alias("problem_id"))
    records = spark.read.parquet(paths["records"]).join(newest, ["page_id", "problem_id"], "left_semi")

    merged = I.upsert_problems(t.bank_problems, records)
    merged.write.partitionBy("contest_type").parquet(paths["bank_problems"])

    stamp = now if now is not None else t.crawl_runs.agg(F.max("started_at")).first()[0]
    frontier = C.frontier_contests(t.crawl_runs, t.contest_catalog)
    contests = M.upsert_contests(t.bank_contests, M.frontier_contest_batch(frontier), stamp)
    contests.write.parquet(paths["bank_contests"])

    changes = I.change_kinds(outcomes, t.bank_problems)
    I.run_summary(t.crawl_runs, t.contest_catalog, outcomes, changes).write.parquet(
        paths["run_summary"]
    )
    paths["manifests"] = os.path.join(out_dir, "manifests")
    run_manifests(spark, t.crawl_runs, paths).write.json(paths["manifests"])
    return paths


def run_manifests(spark: SparkSession, runs: DataFrame, paths: dict[str, str]) -> DataFrame:
    """One manifest per run: key, status, times, counters, arguments, and where its issues are.

    Issues can be many per run, so the manifest counts them and points at the
    issue table instead of embedding them.
    """
    summary = spark.read.parquet(paths["run_summary"])
    issues = spark.read.parquet(paths["issues"]).groupBy("run_key").agg(
        F.count_if(F.col("level") == "error").alias("errors"),
        F.count_if(F.col("level") == "warning").alias("warnings"),
    )
    args = runs.select(
        "run_key", "delay_seconds",
        F.struct("contest_filter", "years_arg", "test_mode").alias("arguments"),
    )
    return summary.join(args, "run_key", "left").join(issues, "run_key", "left").select(
        "run_key", "status", "started_at", "completed_at", "delay_seconds", "contests_attempted",
        "contests_completed", "problems_seen", "problems_created", "problems_updated", "problems_failed",
        "arguments", F.coalesce("errors", F.lit(0)).alias("errors"), F.coalesce("warnings", F.lit(0)).alias("warnings"),
        F.lit(paths["issues"]).alias("issues_path"),
    )


def page_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the ingest job and return its run summaries, read back from the written output."""
    paths = ingest_pages(spark, tables_dir)
    return spark.read.parquet(paths["run_summary"])
