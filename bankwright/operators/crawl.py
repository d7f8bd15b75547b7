"""Crawl runs, their page frontier and fetch logs, and the page archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import keys as K

# Years crawled when a run names none, and the pages of a test-mode run.
DEFAULT_FIRST_YEAR = 2010
DEFAULT_LAST_YEAR = 2024
TEST_MODE_YEAR = 2023
TEST_MODE_TYPE = "AMC_10A"

# Archive layout of a fetched page: data/raw_pages/<run_key>/<contest_key>/problem_<n>.html
ARCHIVE_PATH_PATTERN = r"^data/raw_pages/([^/]+)/([^/]+)/problem_([0-9]+)\.html$"


def run_status(runs: DataFrame) -> DataFrame:
    """Final status of each run: interrupted, failed, completed or still running."""
    reason = F.col("stop_reason")
    status = (
        F.when(reason == "interrupted", F.lit("interrupted"))
        .when(reason.startswith("error"), F.lit("failed"))
        .when(F.col("ended_at").isNotNull(), F.lit("completed"))
        .otherwise(F.lit("running"))
    )
    return runs.select("run_key", status.alias("status"), "started_at", F.col("ended_at").alias("completed_at"))


def _run_years(runs: DataFrame) -> DataFrame:
    arg = F.col("years_arg")
    single = F.regexp_extract(arg, r"^([0-9]+)$", 1)
    lo = F.regexp_extract(arg, r"^([0-9]+)-([0-9]+)$", 1)
    hi = F.regexp_extract(arg, r"^([0-9]+)-([0-9]+)$", 2)
    years = (
        F.when(F.col("test_mode"), F.array(F.lit(TEST_MODE_YEAR)))
        .when(arg.isNull(), F.sequence(F.lit(DEFAULT_FIRST_YEAR), F.lit(DEFAULT_LAST_YEAR)))
        .when(single != "", F.array(single.cast("int")))
        .when((lo != "") & (lo.cast("int") <= hi.cast("int")), F.sequence(lo.cast("int"), hi.cast("int")))
        .otherwise(F.array().cast("array<int>"))
    )
    type_filter = (
        F.when(F.col("test_mode"), F.lit(TEST_MODE_TYPE))
        .otherwise(F.replace(F.upper(F.col("contest_filter")), F.lit(" "), F.lit("_")))
    )
    return runs.select("run_key", years.alias("years"), type_filter.alias("type_filter"))


def frontier_contests(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """(run_key, year, contest_type, problems) for every contest a run's arguments call for.

    The catalog is a fixed dimension (one row per contest type), so it is read
    once and inlined as a literal array; each run picks its types from that
    array, and a filter naming an unknown type picks none.
    """
    rows = catalog.select("contest_type", F.col("problems").cast("int")).collect()
    types = F.array(*[F.struct(F.lit(r[0]).alias("contest_type"), F.lit(r[1]).alias("problems")) for r in rows])
    per_run = _run_years(runs).withColumn("catalog_types", types if rows else F.array().cast(
        "array<struct<contest_type:string,problems:int>>"))
    chosen = F.filter(
        "catalog_types",
        lambda t: F.col("type_filter").isNull() | (t["contest_type"] == F.col("type_filter")),
    )
    return (
        per_run.select("run_key", "years", F.explode(chosen).alias("t"))
        .select("run_key", F.explode("years").alias("year"), "t.contest_type", "t.problems")
    )


def page_frontier(runs: DataFrame, catalog: DataFrame, base_url: str = K.WIKI_BASE_URL) -> DataFrame:
    """Every problem page each run must fetch: years x types x numbers."""
    contests = frontier_contests(runs, catalog)
    ckey = K.contest_key("year", "contest_type")
    pages = contests.select(
        "run_key", "year", "contest_type", ckey.alias("contest_key"),
        F.explode(F.sequence(F.lit(1), F.col("problems"))).alias("problem_number"),
    )
    return pages.select(
        "run_key", "contest_key",
        K.problem_key("contest_key", "problem_number").alias("problem_key"),
        K.problem_url("contest_key", "problem_number", base_url).alias("url"),
        "year", "contest_type", "problem_number",
    ).dropDuplicates(["run_key", "problem_key"])


def fetch_outcomes(attempts: DataFrame) -> DataFrame:
    """HTTP outcome per (run, url): the lowest attempt with 200 or 404 decides."""
    return attempt_outcomes(attempts).drop("last_attempt_at")


def attempt_outcomes(attempts: DataFrame) -> DataFrame:
    """Fetch outcome per (run, url) plus the time of the last attempt.

    All aggregates ignore repeated identical rows, so the log needs no
    separate de-duplication shuffle, and partial aggregation runs before it.
    """
    status = F.col("status_code")
    deciding = F.when(status.isin(200, 404), F.col("attempt"))
    third_failed = (F.col("attempt") == 3) & status.isNull()
    agg = attempts.groupBy("run_key", "url").agg(
        F.min_by(status, deciding).alias("decided_status"),
        F.max(third_failed).alias("third_failed"),
        F.max(F.when(third_failed, F.col("error"))).alias("third_error"),
        F.size(F.collect_set("attempt")).cast("int").alias("attempts"),
        F.max("attempted_at").alias("last_attempt_at"),
    )
    http_status = F.col("decided_status")
    error = (
        F.when(http_status == 200, F.lit(None).cast("string"))
        .when(http_status == 404, F.lit("http_404"))
        .when(F.col("third_failed"), F.col("third_error"))
        .otherwise(F.lit("request_failed"))
    )
    return agg.select(
        "run_key", "url", http_status.cast("int").alias("http_status"), error.alias("error"), "attempts",
        F.coalesce(http_status == 200, F.lit(False)).alias("fetched"), "last_attempt_at",
    )


def run_fetch_counts(attempts: DataFrame, runs: DataFrame) -> DataFrame:
    """Pages seen, fetched and failed, and contests touched, per run."""
    outcomes = fetch_outcomes(attempts).select(
        "run_key", "url", "fetched", F.regexp_extract("url", r"/index\.php/(.+?)_Problems/", 1).alias("ckey")
    )
    per_run = outcomes.groupBy("run_key").agg(
        F.count(F.lit(1)).alias("pages_seen"),
        F.count_if("fetched").alias("pages_fetched"),
        F.count_if(~F.col("fetched")).alias("pages_failed"),
        F.count_distinct("ckey").alias("contests_touched"),
    )
    return runs.select("run_key").join(per_run, "run_key", "left").select(
        "run_key",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("pages_seen", "pages_fetched", "pages_failed", "contests_touched")],
    )


def frontier_coverage(runs: DataFrame, catalog: DataFrame, attempts: DataFrame, base_url: str = K.WIKI_BASE_URL) -> DataFrame:
    """Planned pages against tried pages per run, and attempted pages outside the plan."""
    planned = page_frontier(runs, catalog, base_url).select("run_key", "url", F.lit(True).alias("planned"))
    tried = attempts.select("run_key", "url").distinct().withColumn("tried", F.lit(True))
    both = planned.join(tried, ["run_key", "url"], "full_outer")
    per_run = both.groupBy("run_key").agg(
        F.count_if(F.col("planned")).alias("planned"),
        F.count_if(F.col("planned") & F.col("tried")).alias("tried"),
        F.count_if(F.col("tried") & F.col("planned").isNull()).alias("unplanned"),
    )
    return runs.select("run_key").join(per_run, "run_key", "left").select(
        "run_key",
        F.coalesce("planned", F.lit(0)).cast("long").alias("planned"),
        F.coalesce("tried", F.lit(0)).cast("long").alias("tried"),
        (F.coalesce("planned", F.lit(0)) - F.coalesce("tried", F.lit(0))).cast("long").alias("untried"),
        F.coalesce("unplanned", F.lit(0)).cast("long").alias("unplanned"),
    )


def latest_pages(pages: DataFrame) -> DataFrame:
    """Newest archived page per URL (ties: greatest page_id), with the number of copies."""
    agg = pages.groupBy("url").agg(
        F.max_by(F.struct("page_id", "run_key", "fetched_at"), F.struct("fetched_at", "page_id")).alias("p"),
        F.count(F.lit(1)).alias("copies"),
    )
    return agg.select("url", "p.page_id", "p.run_key", "p.fetched_at", "copies")


def archive_duplicates(pages: DataFrame) -> DataFrame:
    """Pages archived more than once for the same run, URL and fetch time.

    Distinct HTML bodies are counted through their SHA-256 digests, so only
    64-character digests, not whole pages, travel through the shuffle.
    """
    agg = pages.groupBy("run_key", "url", "fetched_at").agg(
        F.count(F.lit(1)).alias("copies"),
        F.size(F.collect_set(F.sha2(F.col("html"), 256))).cast("long").alias("distinct_html"),
        F.min("page_id").alias("keep_page_id"),
    )
    return agg.where(F.col("copies") > 1)


def page_archive_paths(pages: DataFrame) -> DataFrame:
    """Run, contest and problem number recovered from each archive path, checked against the row."""
    path = F.col("snapshot_path")
    parsed = pages.where(F.regexp_like(path, F.lit(ARCHIVE_PATH_PATTERN))).select(
        "page_id", "run_key", "url",
        F.regexp_extract(path, ARCHIVE_PATH_PATTERN, 1).alias("path_run_key"),
        F.regexp_extract(path, ARCHIVE_PATH_PATTERN, 2).alias("path_contest_key"),
        F.regexp_extract(path, ARCHIVE_PATH_PATTERN, 3).try_cast("int").alias("path_problem_number"),
    )
    tail = F.concat(
        F.lit("/"), F.col("path_contest_key"), F.lit("_Problems/Problem_"), F.col("path_problem_number").cast("string")
    )
    consistent = (F.col("path_run_key") == F.col("run_key")) & F.endswith(F.col("url"), tail)
    return parsed.select(
        "page_id", "path_run_key", "path_contest_key", "path_problem_number",
        F.coalesce(consistent, F.lit(False)).alias("consistent"),
    )


def refresh_candidates(problems: DataFrame, pages: DataFrame) -> DataFrame:
    """Bank problems whose page was fetched again after the bank last scraped it."""
    fetched = pages.select("url", "fetched_at")
    bank = problems.select("problem_id", "url", "last_scraped_at")
    joined = fetched.join(bank, "url", "inner")
    agg = joined.groupBy("problem_id", "last_scraped_at").agg(
        F.max("fetched_at").alias("latest_fetch"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("fetched_at") > F.col("last_scraped_at")).alias("newer_fetches"),
    )
    return agg.where(F.col("newer_fetches") > 0).select(
        "problem_id", "last_scraped_at", "latest_fetch", "fetches", "newer_fetches"
    )


def archive_problem_keys(pages: DataFrame) -> DataFrame:
    """Distinct problem keys of the archived page URLs."""
    return pages.select(K.url_problem_key("url").alias("problem_key")).where(F.col("problem_key").isNotNull()).distinct()


def classify_changes(pages: DataFrame, problems: DataFrame) -> DataFrame:
    """``created`` for keys new to the bank, else ``updated`` (even when nothing changes)."""
    keys = archive_problem_keys(pages)
    known = problems.select(F.col("problem_id").alias("problem_key"), F.lit(True).alias("_known")).distinct()
    return keys.join(known, "problem_key", "left").select(
        "problem_key", F.when(F.col("_known"), F.lit("updated")).otherwise(F.lit("created")).alias("change")
    )


def upsert_counts(pages: DataFrame, problems: DataFrame) -> DataFrame:
    """Processed, created and updated keys of a merge of the archive's keys, and the bank size after it."""
    changes = classify_changes(pages, problems)
    counts = changes.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("change") == "created").alias("created"),
        F.count_if(F.col("change") == "updated").alias("updated"),
    )
    bank = problems.agg(F.count_distinct("problem_id")).first()[0]
    return counts.select(
        "processed", "created", "updated", (F.lit(bank) + F.col("created")).alias("bank_after")
    )
