"""Reading a page archive tree and snapshot files.

The archive here is made up for the test: two tiny pages in the crawler's
folder layout and one stray file.
"""

import os
import tempfile

import pytest

from bankwright.operators import extract as X
from bankwright.sources.archive import load_snapshot, read_page_archive, write_pages_by_run

PAGE = (
    "<html><body><div class='mw-parser-output'><h2>Problem</h2><p>How many? (A) 1 (B) 2 (C) 3 (D) 4 (E) 5</p>"
    "<h2>Solution</h2><p>Two.</p></div></body></html>"
)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_archive_tree_reads_as_page_table(spark):
    root = tempfile.mkdtemp(prefix="archive-")
    _write(os.path.join(root, "scrape_20250101T000000Z", "2023_AMC_10A", "problem_3.html"), PAGE)
    _write(os.path.join(root, "scrape_20250101T000000Z", "2021_Fall_AMC_8", "problem_12.html"), "<html></html>")
    _write(os.path.join(root, "notes", "readme.txt"), "not a page")
    pages = read_page_archive(spark, root)
    rows = {r.contest_key: r for r in pages.collect()}
    assert set(rows) == {"2023_AMC_10A", "2021_Fall_AMC_8"}
    assert rows["2023_AMC_10A"].url.endswith("/2023_AMC_10A_Problems/Problem_3")
    assert rows["2021_Fall_AMC_8"].problem_number == 12
    extracted = {r.url: r for r in X.extract_pages(pages.select("page_id", "url", "html")).collect()}
    page = extracted[rows["2023_AMC_10A"].url]
    assert (page.has_content, page.problem_text, page.solution_text) == (
        True, "How many? (A) 1 (B) 2 (C) 3 (D) 4 (E) 5", "Two."
    )


def test_snapshot_parquet_and_csv_read_alike(spark):
    work = tempfile.mkdtemp(prefix="snapshot-")
    df = spark.createDataFrame([("p1", 2021, 1.5, "a, \"quoted\"\nline"), ("p2", 2019, None, None)],
                               "problem_id string, year int, difficulty_estimate double, note string")
    df.write.parquet(os.path.join(work, "snap"))
    df.coalesce(1).write.option("header", True).option("escape", '"').csv(os.path.join(work, "snap.CSV"))
    a = load_snapshot(spark, os.path.join(work, "snap"))
    b = load_snapshot(spark, os.path.join(work, "snap.CSV"), schema=df.schema)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    with pytest.raises(ValueError):
        load_snapshot(spark, os.path.join(work, "snap.json"))


def test_pages_by_run(spark, sf_small, scratch_dir):
    pages = spark.read.parquet(f"{sf_small}/wiki_pages.parquet")
    runs = sorted(r[0] for r in pages.select("run_key").distinct().collect())
    out = os.path.join(scratch_dir, "pages")
    write_pages_by_run(pages.where(pages["run_key"] != runs[0]), out)
    write_pages_by_run(pages.where(pages["run_key"] == runs[0]), out)
    kept = spark.read.parquet(out)
    assert sorted(map(tuple, kept.select(pages.columns).collect())) == sorted(map(tuple, pages.collect()))
    one = kept.where(kept["run_key"] == runs[0])
    assert "PartitionFilters: [isnotnull(run_key" in one._jdf.queryExecution().toString()
