"""Page ingest: from crawl logs and the page archive to problems, audit logs and run summaries.

The flow per crawl run is the crawler's: every page it tried gets one audit
row; a page is accepted unless its fetch failed, it has no article
container, or its problem section is empty (the first failure wins); each
accepted page yields one problem record; failed pages raise an error issue
and accepted pages without a solution a warning.

Everything here is joins and aggregates keyed by (run_key, url) or by
problem key.  They carry keys and flags; the texts of the pages that count are
joined last.  The only Python is the one extraction pass in ``extract``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import keys as K
from ..functions import numeric as N
from ..functions import text as TX
from . import crawl as C
from . import extract as X
from . import merge as M
from .common import broadcast_if_small

# A contest key is "<year>_<type>" or "2021_Fall_<type>".
_CONTEST_KEY = r"^([0-9]{4})_(?:Fall_)?(.+)$"

# Failure reasons, in the order they are checked.
MISSING_PAGE = "missing_snapshot"
MISSING_CONTAINER = "missing_content_div"
EMPTY_PROBLEM = "empty_problem_text"
UNKNOWN_PAGE = "unrecognised_problem_url"
UNKNOWN_TYPE = "unknown_contest_type"
EMPTY_SOLUTION = "empty_solution_text"

RECORD_COLUMNS = (
    "problem_id", "contest_key", "url", "year", "contest_type", "problem_number", "difficulty_estimate",
    "problem_text", "solution_text", "has_diagram", "answer_choices", "problem_length_words",
    "problem_length_chars", "solution_length_words", "solution_length_chars", "problem_sentence_count",
    "estimated_solve_minutes", "last_scraped_at",
)


def archived_extraction(extracted: DataFrame) -> DataFrame:
    """One extracted page per (run, url), without its texts: the newest usable fetch, then the smallest page_id.

    A page is usable when its container and problem text were read; a broken
    later copy does not displace a good earlier one.  Pages archived twice by
    the same run are copies, so one stands for both.
    ``max_by`` is a partial aggregate: each task keeps one candidate per key.
    """
    facts = extracted.select(
        *[c for c in extracted.columns if c in ("run_key", "url", "page_id", "snapshot_path", "fetched_at", "has_content", "parse_error", "page_row")],
        TX.non_empty("problem_text").alias("has_problem"), TX.non_empty("solution_text").alias("has_solution"),
    )
    cols = [c for c in facts.columns if c not in ("run_key", "url")]
    usable = F.col("parse_error").isNull() & F.col("has_content") & F.col("has_problem")
    order = F.struct(
        F.coalesce(usable, F.lit(False)).alias("usable"), F.col("fetched_at"), (-F.col("page_id")).alias("neg_id")
    )
    agg = facts.groupBy("run_key", "url").agg(
        F.max_by(F.struct(*cols), order).alias("p"), F.count(F.lit(1)).alias("archived_copies")
    )
    return agg.select("run_key", "url", "p.*", "archived_copies")


def page_outcomes(attempts: DataFrame, archived: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every tried page, accepted or rejected with the first failure reason.

    Pages come from the attempt log; an archived page missing from the log
    still counts, as a successful fetch, since only successful fetches are
    archived.  Extraction flags are kept for rejected pages too.
    """
    tried = C.attempt_outcomes(attempts).withColumn("logged", F.lit(True))
    pages = archived.withColumn("archived", F.lit(True))
    both = tried.join(pages, ["run_key", "url"], "full_outer")
    cat = broadcast_if_small(catalog.select("contest_type", F.lit(True).alias("known_type")), 10_000)
    ckey = K.url_contest_key("url")
    both = both.select(
        "*",
        ckey.alias("contest_key"),
        F.regexp_extract(ckey, _CONTEST_KEY, 2).alias("contest_type"),
        F.regexp_extract(ckey, _CONTEST_KEY, 1).try_cast("int").alias("year"),
        K.url_problem_number("url").alias("problem_number"),
        K.url_problem_key("url").alias("problem_key"),
    ).join(cat, "contest_type", "left")

    archived_ok = F.coalesce(F.col("archived"), F.lit(False))
    http_status = F.when(F.col("logged").isNotNull(), F.col("http_status")).otherwise(F.lit(200)).cast("int")
    fetch_failed = F.coalesce(http_status != 200, F.lit(True))
    has_content = F.coalesce(F.col("has_content"), F.lit(False))
    has_problem, has_solution = (F.coalesce(c, F.lit(False)) for c in ("has_problem", "has_solution"))
    reason = (
        F.when(fetch_failed, F.coalesce(F.col("error"), F.lit("page_unavailable")))
        .when(~archived_ok, F.lit(MISSING_PAGE))
        .when(F.col("parse_error").isNotNull(), F.col("parse_error"))
        .when(~has_content, F.lit(MISSING_CONTAINER))
        .when(~has_problem, F.lit(EMPTY_PROBLEM))
        .when(F.col("problem_key").isNull(), F.lit(UNKNOWN_PAGE))
        .when(F.col("known_type").isNull(), F.lit(UNKNOWN_TYPE))
    )
    return both.select(
        "run_key", "url", "problem_key", "contest_key", "contest_type", "year", "problem_number",
        http_status.alias("http_status"),
        reason.isNull().alias("accepted"),
        reason.alias("failure_reason"),
        (~fetch_failed & archived_ok & has_problem).alias("extracted_problem_text"),
        (~fetch_failed & archived_ok & has_solution).alias("extracted_solution_text"),
        F.when(~fetch_failed, F.col("snapshot_path")).alias("snapshot_path"),
        F.when(~fetch_failed, F.col("page_id")).alias("page_id"),
        F.coalesce(F.when(~fetch_failed, F.col("fetched_at")), F.col("last_attempt_at")).alias("fetched_at"),
        *[c for c in archived.columns if c == "page_row"],
    )


def newest_pages(outcomes: DataFrame) -> DataFrame:
    """Per problem, the newest accepted page (ties: greatest page_id)."""
    pages = outcomes.where("accepted")
    cols = [c for c in pages.columns if c != "problem_key"]
    newest = F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id"))
    return pages.groupBy("problem_key").agg(newest.alias("p")).select("problem_key", "p.*")


def with_texts(pages: DataFrame, extracted: DataFrame) -> DataFrame:
    """Page outcomes with the texts and images of their pages, from the written extraction that they were made from."""
    texts = extracted.select("page_row", *[F.coalesce(c, F.lit("")).alias(c) for c in ("problem_text", "solution_text")], "full_text", "images")
    return pages.join(texts, "page_row")


def raw_page_log(outcomes: DataFrame) -> DataFrame:
    """One audit row per tried page, success or failure."""
    return outcomes.select(
        "run_key", "problem_key", "url", "snapshot_path", "http_status", "extracted_problem_text",
        "extracted_solution_text", F.col("failure_reason").alias("parse_error"), "fetched_at",
    )


def issue_log(outcomes: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """Errors for rejected pages, the missing-solution warning for accepted ones, and run-level errors."""
    page_issues = outcomes.select(
        "run_key",
        F.when(~F.col("accepted"), F.lit("error"))
        .when(~F.col("extracted_solution_text"), F.lit("warning")).alias("level"),
        "problem_key", "url",
        F.when(~F.col("accepted"), F.col("failure_reason"))
        .when(~F.col("extracted_solution_text"), F.lit(EMPTY_SOLUTION)).alias("message"),
        F.col("fetched_at").alias("logged_at"),
    ).where(F.col("level").isNotNull())
    if runs is None:
        return page_issues
    reason = F.col("stop_reason")
    run_issues = runs.select(
        "run_key",
        F.lit("error").alias("level"),
        F.lit("run").alias("problem_key"),
        F.lit("").alias("url"),
        F.when(reason == "interrupted", F.lit("keyboard_interrupt"))
        .when(reason.startswith("error"), F.trim(F.regexp_replace(reason, r"^error:?", "")))
        .alias("message"),
        F.coalesce(F.col("ended_at"), F.col("started_at")).alias("logged_at"),
    ).where(F.col("message").isNotNull())
    return page_issues.unionByName(run_issues)


def problem_records(accepted: DataFrame, catalog: DataFrame) -> DataFrame:
    """The problem row of each accepted page, with page_id and run_key kept for lineage."""
    cat = catalog.select(
        "contest_type",
        F.col("problems").alias("_n"), F.col("diff_min").alias("_lo"), F.col("diff_max").alias("_hi"),
    )
    rows = accepted.join(broadcast_if_small(cat, 10_000), "contest_type", "inner")
    p_words = TX.word_count("problem_text")
    return rows.select(
        F.col("problem_key").alias("problem_id"),
        "contest_key", "url", "year", "contest_type", "problem_number",
        N.difficulty_from_position("problem_number", "_n", "_lo", "_hi", 3).alias("difficulty_estimate"),
        "problem_text", "solution_text",
        X.has_diagram().alias("has_diagram"),
        X.answer_choices().alias("answer_choices"),
        p_words.alias("problem_length_words"),
        TX.char_count("problem_text").alias("problem_length_chars"),
        TX.word_count("solution_text").alias("solution_length_words"),
        TX.char_count("solution_text").alias("solution_length_chars"),
        TX.sentence_count("problem_text").alias("problem_sentence_count"),
        N.exact_round(N.minutes_from_words(p_words), 2).alias("estimated_solve_minutes"),
        F.col("fetched_at").alias("last_scraped_at"),
        "page_id", "run_key",
    )


def newest_records(records: DataFrame) -> DataFrame:
    """Per problem, the record of the newest accepted fetch (ties: greatest page_id).

    A partial aggregate keeps one candidate per problem in each task, so a
    problem re-crawled by every run costs the shuffle one row per task.
    """
    cols = [c for c in records.columns if c != "problem_id"]
    agg = records.groupBy("problem_id").agg(
        F.max_by(F.struct(*cols), F.struct("last_scraped_at", "page_id")).alias("r")
    )
    return agg.select("problem_id", "r.*")


def upsert_problems(bank: DataFrame, newest: DataFrame, newest_by: str | None = "last_scraped_at") -> DataFrame:
    """Merge the newest records into the bank by problem key.

    Extracted columns overwrite the stored ones; topics, techniques and
    ``created_at`` survive a re-ingest.  New problems start with no topic and
    empty lists.  Times come from each record's fetch time, and a page fetched
    before the stored text was leaves the problem as it is, unless
    ``newest_by`` is None.
    """
    supplied = [c for c in RECORD_COLUMNS if c in bank.columns]
    batch = newest.select(*supplied)
    defaults = {
        "secondary_topics": F.array().cast("array<string>"),
        "techniques": F.array().cast("array<string>"),
    }
    return M.upsert(bank, batch, ["problem_id"], None, defaults, stamp_from="last_scraped_at", newest_by=newest_by)


def change_kinds(outcomes: DataFrame, bank: DataFrame) -> DataFrame:
    """Created or updated, per accepted page of ``outcomes``, as the runs applied them in fetch order.

    A page creates its problem when the key is new to the stored bank and no
    earlier accepted fetch had created it; every other accepted page updates.
    """
    records = outcomes.where("accepted").select(
        "run_key", "url", F.col("problem_key").alias("problem_id"), F.col("fetched_at").alias("last_scraped_at"), "page_id"
    )
    first = records.groupBy("problem_id").agg(
        F.min(F.struct("last_scraped_at", "page_id")).alias("_first")
    )
    known = bank.select("problem_id", F.lit(True).alias("_known"))
    marks = first.join(known, "problem_id", "left")
    return records.join(
        marks, "problem_id", "inner"
    ).select(
        "run_key", "url", "problem_id",
        F.when(
            F.col("_known").isNull() & (F.struct("last_scraped_at", "page_id") == F.col("_first")),
            F.lit("created"),
        ).otherwise(F.lit("updated")).alias("change"),
    )


def run_summary(runs: DataFrame, catalog: DataFrame, outcomes: DataFrame, changes: DataFrame) -> DataFrame:
    """Per crawl run: status, contests attempted and completed, and page counts.

    A contest is attempted when the run's arguments call for it and completed
    when every one of its pages was tried, even if all of them failed.
    seen = created + updated + failed holds for every run.
    """
    status = C.run_status(runs).select("run_key", "status", "started_at", "completed_at")
    frontier = C.page_frontier(runs, catalog).select("run_key", "contest_key", "url")
    tried = outcomes.select("run_key", "url", F.lit(True).alias("_tried"))
    per_contest = frontier.join(tried, ["run_key", "url"], "left").groupBy("run_key", "contest_key").agg(
        F.bool_and(F.col("_tried").isNotNull()).alias("_complete")
    )
    contests = per_contest.groupBy("run_key").agg(
        F.count(F.lit(1)).alias("contests_attempted"), F.count_if("_complete").alias("contests_completed")
    )
    kinds = outcomes.select("run_key", "url", "accepted").join(
        changes.select("run_key", "url", "change"), ["run_key", "url"], "left"
    )
    pages = kinds.groupBy("run_key").agg(
        F.count(F.lit(1)).alias("problems_seen"),
        F.count_if(F.col("change") == "created").alias("problems_created"),
        F.count_if(F.col("change") == "updated").alias("problems_updated"),
        F.count_if(~F.col("accepted")).alias("problems_failed"),
    )
    out = status.join(contests, "run_key", "left").join(pages, "run_key", "left")
    counts = ("contests_attempted", "contests_completed", "problems_seen", "problems_created",
              "problems_updated", "problems_failed")
    return out.select(
        "run_key", "status", "started_at", "completed_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
    )


def missing_problems(frontier: DataFrame, outcomes: DataFrame, runs: DataFrame, bank: DataFrame) -> DataFrame:
    """Problems that runs were asked for but that neither the bank nor any accepted page has.

    ``frontier`` is the page frontier and ``outcomes`` the page outcomes of
    all runs.  The reason is that of the latest run which tried the page.
    """
    have = outcomes.where("accepted").select(F.col("problem_key")).union(bank.select("problem_id")).distinct()
    planned = frontier.groupBy("problem_key", "url").agg(F.count_distinct("run_key").alias("runs_planned"))
    missing = planned.join(have, "problem_key", "left_anti")
    tried = outcomes.select("run_key", "url", "failure_reason").join(runs.select("run_key", "started_at"), "run_key")
    per_url = tried.groupBy("url").agg(
        F.count_distinct("run_key").alias("runs_tried"),
        F.max_by(F.struct("run_key", "failure_reason"), F.struct("started_at", "run_key")).alias("last"),
    )
    return missing.join(per_url, "url", "left").select(
        "problem_key", "url", "runs_planned", F.coalesce("runs_tried", F.lit(0)).cast("long").alias("runs_tried"),
        F.col("last.run_key").alias("last_run"),
        F.when(F.col("last").isNull(), "never_tried").otherwise(F.col("last.failure_reason")).alias("reason"),
    )
