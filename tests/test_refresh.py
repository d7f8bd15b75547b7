"""Jobs that bring the bank up to date: what is still missing, and papers from the refreshed bank."""

import os

import pytest
from pyspark.sql import functions as F

from bankwright.functions import text
from bankwright.operators import merge
from bankwright.plans import assembly, crawl, ingest
from bankwright.sources.tables import Tables


@pytest.mark.parametrize("tables", ["sf_small", "odd_dir"])
def test_missing_problems(spark, request, tables):
    folder = request.getfixturevalue(tables)
    t = Tables(spark, folder)
    frontier, outcomes = crawl.page_frontier(spark, folder).collect(), ingest.page_outcomes(spark, folder).collect()
    started = {r.run_key: r.started_at for r in t.crawl_runs.collect()}
    have = {r.problem_id for r in t.bank_problems.collect()} | {r.problem_key for r in outcomes if r.accepted}
    tried = {}
    for r in outcomes:
        if r.run_key in started:
            tried.setdefault(r.url, {})[r.run_key] = r.failure_reason
    want = {}
    for r in frontier:
        if r.problem_key not in have:
            runs = tried.get(r.url, {})
            last = max(runs, key=lambda k: (started[k], k), default=None)
            planned = {f.run_key for f in frontier if f.url == r.url}
            want.setdefault(r.problem_key, (r.url, len(planned), len(runs), last, runs[last] if last else "never_tried"))
    got = ingest.missing_problems(spark, folder).collect()
    assert {r.problem_key: tuple(r)[1:] for r in got} == want
    assert len(got) == len(want)


def test_papers_from_the_refreshed_bank(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    items = assembly.crawl_to_papers(spark, sf_small, out).collect()
    stored = {r.problem_id: r for r in Tables(spark, sf_small).bank_problems.collect()}
    bank = spark.read.parquet(os.path.join(out, "bank_problems"))
    newest = {r.problem_id: r for r in ingest.newest_records(spark, sf_small).collect()}
    rows = {r.problem_id: r for r in bank.collect()}
    assert rows.keys() == stored.keys() | newest.keys()
    assert all(rows[k].problem_text == (newest.get(k) or stored[k]).problem_text for k in rows)
    assert items and all(r.is_new == (r.problem_id not in stored) for r in items)
    assert spark.read.parquet(os.path.join(out, "issues")).count()
    # Again from the refreshed bank: the same papers.
    again, _ = assembly._assembled(spark, sf_small, bank)
    assert {(r.name, r.order_index): r.problem_id for r in again.collect()} == {(r.name, r.order_index): r.problem_id for r in items}


def test_tied_edits_and_padded_topics(spark):
    rows = [("p", 5, " b\t\n"), ("p", 5, "A"), ("p", 4, "z"), ("q", 1, None)]
    edits = spark.createDataFrame(rows, "problem_id string, tagged_at int, primary_topic string").withColumns(
        {"editor": F.lit("e"), "secondary_topics": F.lit(None).cast("array<string>"), "techniques": F.lit(None).cast("array<string>")}
    )
    latest = merge.latest_tag_values(merge.normalized_edits(edits))
    assert {r.problem_id: r.primary_topic for r in latest.collect()} == {"p": "b", "q": None}
    assert edits.select(text.normalize_topic("primary_topic")).first()[0] == "b"
