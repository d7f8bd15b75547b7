"""Streaming jobs equal their batch jobs across restarts, repeats and out-of-order arrival."""

import os
import tempfile

from pyspark.sql import functions as F

import pytest

from bankwright.operators import crawl as C
from bankwright.operators import merge as M
from bankwright.plans import ingest
from bankwright.session import ship_package
from bankwright.sources.tables import Tables
from bankwright.streaming import jobs as J

from .oracle import rows_key


def _split_into_files(df, folder, prefix, parts):
    """Write ``df`` as ``parts`` files, newest rows first, so arrival is out of time order."""
    os.makedirs(folder, exist_ok=True)
    shares = df.withColumn("_part", F.abs(F.hash("*")) % parts)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"{prefix}-{p}.parquet")
        shares.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(path + ".d")
        paths.append(path + ".d")
    return paths


def _stage(spark, src_dirs, folder, name):
    """Copy one written part into the watched folder as a single Parquet file."""
    import pyarrow.parquet as pq

    pq.write_table(spark.read.parquet(src_dirs).toArrow(), os.path.join(folder, name))


@pytest.mark.parametrize("merge_after", [1, J.MERGE_AFTER])
def test_fetch_outcomes_stream_survives_restart_and_repeats(spark, sf_small, merge_after):
    attempts = spark.read.parquet(os.path.join(sf_small, "fetch_attempts.parquet"))
    work = tempfile.mkdtemp(prefix="stream-attempts-")
    parts = _split_into_files(attempts.orderBy(F.desc("attempted_at")), os.path.join(work, "parts"), "a", 3)
    watched = os.path.join(work, "watched")
    os.makedirs(watched)
    ckpt, out = os.path.join(work, "ckpt"), os.path.join(work, "out")
    _stage(spark, parts[2], watched, "attempts-0.parquet")
    _stage(spark, parts[0], watched, "attempts-1.parquet")
    J.stream_fetch_outcomes(spark, watched, "attempts-*.parquet", ckpt, out, merge_after)
    # Restart on the same checkpoint after more files land, one of them a repeat.
    _stage(spark, parts[1], watched, "attempts-2.parquet")
    _stage(spark, parts[0], watched, "attempts-3.parquet")
    got = J.stream_fetch_outcomes(spark, watched, "attempts-*.parquet", ckpt, out, merge_after)
    want = C.fetch_outcomes(attempts).select("run_key", "url", "http_status", "error")
    assert rows_key(got.collect()) == rows_key(want.collect())


def test_tag_stream_equals_batch_merge(spark, sf_small):
    tags = spark.read.parquet(os.path.join(sf_small, "problem_tags.parquet"))
    bank = spark.read.parquet(os.path.join(sf_small, "bank_problems.parquet"))
    work = tempfile.mkdtemp(prefix="stream-tags-")
    parts = _split_into_files(tags.orderBy(F.desc("tagged_at")), os.path.join(work, "parts"), "t", 2)
    watched = os.path.join(work, "watched")
    os.makedirs(watched)
    ckpt, out = os.path.join(work, "ckpt"), os.path.join(work, "out")
    _stage(spark, parts[1], watched, "tags-0.parquet")
    J.stream_tag_merge(spark, bank, watched, "tags-*.parquet", ckpt, out)
    _stage(spark, parts[0], watched, "tags-1.parquet")
    _stage(spark, parts[1], watched, "tags-2.parquet")
    got = J.stream_tag_merge(spark, bank, watched, "tags-*.parquet", ckpt, out)
    want = M.apply_problem_tags(bank, tags).drop("tagged")
    assert rows_key(got.collect()) == rows_key(want.collect())


def test_page_stream_reads_a_base_and_newer_batches(spark, sf_small):
    """After every restart the bank equals batch ingest of all pages so far; merged batches are not read again."""
    t = Tables(spark, sf_small)
    ship_package(spark)
    work = tempfile.mkdtemp(prefix="stream-pages-")
    parts = _split_into_files(t.wiki_pages, os.path.join(work, "parts"), "p", 4)
    watched, out = os.path.join(work, "watched"), os.path.join(work, "out")
    os.makedirs(watched)
    for n, part in enumerate(parts):
        _stage(spark, part, watched, f"pages-{n}.parquet")
        bank = J.incremental_ingest(spark, t.bank_problems, t.fetch_attempts, t.contest_catalog, watched,
                                    "pages-*.parquet", os.path.join(work, "ckpt"), out, merge_after=2)
        read = {os.path.relpath(f.removeprefix("file://"), out).split("/")[0].split("-")[0]
                for f in bank.inputFiles() if f"{out}/" in f}
        assert read == [{"batch=0"}, {"base=1"}, {"base=1", "batch=2"}, {"base=3"}][n]
    want = ingest.upsert_problems(spark, sf_small)
    assert rows_key(bank.select(*want.columns).collect()) == rows_key(want.collect())


def test_unfinished_base_is_ignored(spark, scratch_dir):
    for n, value in enumerate("abc"):
        spark.createDataFrame([(1, value, n), (n + 2, value, n)], "k int, v string, _batch int").write.parquet(f"{scratch_dir}/batch={n}")
    # A write that stopped half way leaves files but no mark of success.
    os.makedirs(f"{scratch_dir}/base=2-half/_temporary")
    want = [(1, "c"), (2, "a"), (3, "b"), (4, "c")]
    for merge_after in (9, 3, 3):
        assert sorted(map(tuple, J.latest_rows(spark, scratch_dir, ["k"], merge_after).collect())) == want
    assert len([d for d in os.listdir(scratch_dir) if d.startswith("base=")]) == 2
