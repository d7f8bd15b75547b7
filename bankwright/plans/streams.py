"""Streaming jobs over the crawl and tag logs, each run to the end of the data available now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path, ship_package
from ..sources.tables import Tables
from ..streaming import jobs as J
from . import crawl, merge

# Once every row has arrived, a stream's result equals its batch job; the
# reference SQL of both streams is the batch SQL narrowed to the stream's columns.
STREAM_FETCH_OUTCOMES_SQL = f"SELECT run_key, url, http_status, error FROM ({crawl.FETCH_OUTCOMES_SQL})"
STREAM_TAG_MERGE_SQL = (
    f"SELECT problem_id, primary_topic, secondary_topics, techniques FROM ({merge.APPLY_PROBLEM_TAGS_SQL})"
)


def stream_fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch outcomes kept current while the attempt log is read as a stream."""
    root = scratch_path(spark, "stream-fetch-outcomes")
    return J.stream_fetch_outcomes(
        spark, tables_dir, "fetch_attempts.parquet", f"{root}/checkpoint", f"{root}/updates"
    )


def stream_tag_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bank's tags after applying the tag-edit log read as a stream."""
    root = scratch_path(spark, "stream-tag-merge")
    bank = Tables(spark, tables_dir).bank_problems
    return J.stream_tag_merge(spark, bank, tables_dir, "problem_tags.parquet", f"{root}/checkpoint", f"{root}/updates")


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bank after folding in the page archive read as a stream."""
    ship_package(spark)
    t = Tables(spark, tables_dir)
    root = scratch_path(spark, "incremental-ingest")
    return J.incremental_ingest(
        spark, t.bank_problems, t.fetch_attempts, t.contest_catalog, tables_dir, "wiki_pages.parquet",
        f"{root}/checkpoint", f"{root}/records",
    )
