"""Page archives and snapshot files on disk.

A crawler keeps the HTML of every fetched page at
``<root>/<run_key>/<contest_key>/problem_<n>.html``.  ``read_page_archive``
loads such a tree as a page table (one row per file, keys recovered from the
path), so the extraction job can run on an archive as well as on a page table.
``write_pages_by_run`` keeps page tables by run.

Snapshots are frozen as Parquet, or exchanged as CSV; ``load_snapshot``
reads either by the path's suffix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import keys as K

# <run_key>/<contest_key>/problem_<n>.html at the end of a file path.
ARCHIVE_FILE = r"([^/]+)/([^/]+)/problem_([0-9]+)\.html$"
# Files that hold the pages of one run, at most, so that a large run is not written by one task.
WRITERS_PER_RUN = 16


def read_page_archive(spark: SparkSession, root: str, base_url: str = K.WIKI_BASE_URL) -> DataFrame:
    """Every archived page under ``root`` as (run_key, contest_key, problem_number, url, snapshot_path, fetched_at, html).

    Each file is read whole; its modification time stands for the fetch time.
    Files that do not follow the layout are skipped.
    """
    files = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "problem_*.html")
        .text(root)
        .select(F.col("value").alias("html"), F.col("_metadata.file_path").alias("path"),
                F.col("_metadata.file_modification_time").alias("fetched_at"))
    )
    path = F.col("path")
    parsed = files.where(F.regexp_like(path, F.lit(ARCHIVE_FILE))).select(
        F.regexp_extract(path, ARCHIVE_FILE, 1).alias("run_key"),
        F.regexp_extract(path, ARCHIVE_FILE, 2).alias("contest_key"),
        F.regexp_extract(path, ARCHIVE_FILE, 3).cast("int").alias("problem_number"),
        "path", "fetched_at", "html",
    )
    return parsed.select(
        F.xxhash64("path").alias("page_id"),
        "run_key", "contest_key", "problem_number",
        K.problem_url("contest_key", "problem_number", base_url).alias("url"),
        F.col("path").alias("snapshot_path"), "fetched_at", "html",
    )


def write_pages_by_run(pages: DataFrame, path: str) -> None:
    """Add archived pages to a Parquet archive with one folder per crawl run.

    A run's pages are written once, when it ends; readers that ask for some
    runs open only their folders.
    """
    pages.repartition("run_key", F.pmod(F.xxhash64("url"), F.lit(WRITERS_PER_RUN))).write.mode("append").partitionBy("run_key").parquet(path)


def load_snapshot(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A training snapshot from Parquet or CSV, chosen by the path's suffix (any case).

    Parquet folders written by the snapshot job have no suffix and read as
    Parquet.  Any other suffix is an error.
    """
    lower = path.rstrip("/").lower()
    if lower.endswith(".csv"):
        reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
        return reader.csv(path)
    name = lower.rsplit("/", 1)[-1]
    if lower.endswith(".parquet") or "." not in name:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    raise ValueError(f"unsupported snapshot format: {path}")
