"""Page ingest on the small tables: the Spark pass against direct reads, and count invariants."""

import os

import duckdb

from bankwright.functions import wikihtml as W
from bankwright.operators import merge
from bankwright.plans import ingest, streams

from .oracle import rows_key


def test_page_pass_equals_direct_reads(spark, sf_small):
    pages = duckdb.sql(
        f"SELECT page_id, html FROM read_parquet('{os.path.join(sf_small, 'wiki_pages.parquet')}')"
    ).fetchall()
    want = {}
    for page_id, html in pages:
        r = W.read_page(html)
        want[page_id] = (r["problem_text"], r["solution_text"], r["full_text"]) if r["has_content"] else (None, None, None)
    got = {
        r.page_id: (r.problem_text, r.solution_text, r.full_text)
        for r in ingest.page_sections(spark, sf_small).collect()
    }
    assert got == want


def test_run_counts_add_up(spark, sf_small):
    for r in ingest.run_summary(spark, sf_small).collect():
        assert r.problems_seen == r.problems_created + r.problems_updated + r.problems_failed, r.run_key
        assert r.contests_completed <= r.contests_attempted


def test_every_tried_page_has_one_log_row(spark, odd_dir):
    log = ingest.raw_page_log(spark, odd_dir)
    assert log.count() == log.select("run_key", "url").distinct().count()
    failed = log.where("parse_error IS NOT NULL").count()
    errors = ingest.issue_log(spark, odd_dir).where("level = 'error'").count()
    assert failed == errors


def test_incremental_ingest_equals_batch(spark, sf_small):
    batch = ingest.upsert_problems(spark, sf_small)
    stream = streams.incremental_ingest(spark, sf_small)
    assert rows_key(stream.select(*batch.columns).collect()) == rows_key(batch.collect())


def test_older_page_leaves_newer_text(spark):
    columns = "problem_id string, problem_text string, last_scraped_at int"
    bank = spark.createDataFrame([("a", "new", 5), ("b", "old", 5), ("c", "undated", None)], columns)
    batch = spark.createDataFrame([("a", "late", 4), ("b", "newer", 6), ("c", "dated", 1), ("d", "first", 1)], columns)
    merged = merge.upsert(bank, batch, ["problem_id"], None, newest_by="last_scraped_at")
    got = {r.problem_id: (r.problem_text, r.last_scraped_at) for r in merged.collect()}
    assert got == {"a": ("new", 5), "b": ("newer", 6), "c": ("dated", 1), "d": ("first", 1)}
