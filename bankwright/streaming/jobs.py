"""Structured Streaming versions of the incremental jobs.

Each job reads its log as a file stream and keeps its result current:

* fetch outcomes: a stateful aggregation per (run, url) whose aggregates
  (minimum deciding attempt, attempt 3's error) give the same answer whatever
  the arrival order and however often a row repeats, so late attempts still
  count;
* tag merge: a stateful aggregation per problem keeping, per tag column, the
  newest supplied value;
* page ingest: each micro-batch of pages is parsed and its accepted records
  are appended; the bank is the merge of the newest record per problem.

State lives in the checkpoint location, so a restarted query resumes without
losing or double-applying rows.  Updated keys are written per micro-batch
under ``batch=<id>`` (overwritten on replay, so writes are idempotent); the
current result is the latest row per key across batches.  Once enough batches
have gathered they are merged into a base, after which only that base and
newer batches are read, however long the stream has run.  No watermark is
set: the logs are keyed facts, not event-time windows, and a late row must
still change its key's result.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import extract as X
from ..operators import ingest as I
from ..operators import merge as M
from ..session import scratch_path

TAG_COLUMNS = M.TAG_COLUMNS
# Micro-batches that are read one by one before they are merged into a base.
MERGE_AFTER = 16


def file_stream(spark: SparkSession, folder: str, file_glob: str, schema, files_per_batch: int = 100) -> DataFrame:
    """The Parquet tables of ``folder`` matching ``file_glob`` as a stream, many files per micro-batch.

    A table may be one file, which a stream finds by name in its folder, or a
    folder of part files, which is read as it is.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{file_glob}")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return reader.parquet(f"{folder}/{file_glob}")
    return reader.option("pathGlobFilter", file_glob).parquet(folder)


def _write_updates(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(
            os.path.join(out_dir, f"batch={batch_id}")
        )
    return write


def run_to_end(stream: DataFrame, checkpoint: str, out_dir: str, mode: str = "update") -> None:
    """Process everything available now, then stop (the query can be started again later)."""
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_updates(out_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _numbered(spark: SparkSession, pattern: str) -> dict[int, str]:
    """Folders that match ``pattern``, or hold a file that does, by the batch number in their name."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    paths = [re.sub(r"/_SUCCESS$", "", f.getPath().toString()) for f in found]
    return {int(re.search(r"=(\d+)[^/]*$", p)[1]): p for p in paths}


def current_rows(spark: SparkSession, out_dir: str, newest: Callable[[DataFrame], DataFrame],
                 merge_after: int = MERGE_AFTER) -> DataFrame:
    """``newest`` of all rows that micro-batches wrote to ``out_dir``.

    ``newest`` keeps one row per key and all columns, and may be applied to
    its own result and further rows.  From ``merge_after`` unmerged batches
    on, the result is written as the new base, ``base=<last batch>-<random>``.
    A base counts only once its write has ended, so a job that stops half way
    loses nothing.  Older batches and bases are not read again; they are left
    for the owner of ``out_dir`` to delete.
    """
    bases = _numbered(spark, f"{out_dir}/base=*/_SUCCESS")
    merged = max(bases, default=-1)
    fresh = {n: p for n, p in _numbered(spark, f"{out_dir}/batch=*").items() if n > merged}
    rows = newest(spark.read.parquet(*[bases[n] for n in bases if n == merged], *fresh.values()))
    if len(fresh) < merge_after:
        return rows
    base = f"{out_dir}/base={max(fresh)}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(base)
    return spark.read.parquet(base)


def latest_rows(spark: SparkSession, out_dir: str, keys: list[str], merge_after: int = MERGE_AFTER) -> DataFrame:
    """The newest row per key over all written micro-batches."""

    def newest(rows: DataFrame) -> DataFrame:
        cols = [c for c in rows.columns if c not in keys]
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "_batch").alias("r")).select(*keys, "r.*")

    return current_rows(spark, out_dir, newest, merge_after).drop("_batch")


# Fetch outcomes


def attempt_state(attempts: DataFrame) -> DataFrame:
    """Per (run, url): the deciding (attempt, status) and attempt 3's failure."""
    status = F.col("status_code")
    third_failed = (F.col("attempt") == 3) & status.isNull()
    return attempts.groupBy("run_key", "url").agg(
        F.min(F.when(status.isin(200, 404), F.struct("attempt", "status_code"))).alias("_decided"),
        F.max(third_failed).alias("_third_failed"),
        F.max(F.when(third_failed, F.col("error"))).alias("_third_error"),
    )


def outcome_columns(state: DataFrame) -> DataFrame:
    http_status = F.col("_decided.status_code")
    error = (
        F.when(http_status == 200, F.lit(None).cast("string"))
        .when(http_status == 404, F.lit("http_404"))
        .when(F.col("_third_failed"), F.col("_third_error"))
        .otherwise(F.lit("request_failed"))
    )
    return state.select("run_key", "url", http_status.cast("int").alias("http_status"), error.alias("error"))


def stream_fetch_outcomes(spark: SparkSession, folder: str, file_glob: str, checkpoint: str, out_dir: str,
                          merge_after: int = MERGE_AFTER) -> DataFrame:
    """Keep fetch outcomes current over an attempt-log stream; returns the current result."""
    schema = spark.read.parquet(os.path.join(folder, file_glob)).schema
    stream = file_stream(spark, folder, file_glob, schema)
    run_to_end(attempt_state(stream), checkpoint, out_dir)
    return outcome_columns(latest_rows(spark, out_dir, ["run_key", "url"], merge_after))


# Tag merge


def tag_state(edits: DataFrame) -> DataFrame:
    """Per problem and tag column, the newest supplied value and its time."""
    aggs = []
    for c in TAG_COLUMNS:
        at = F.when(F.col(c).isNotNull(), F.col("tagged_at"))
        aggs += [F.max_by(F.col(c), at).alias(c), F.max(at).alias(f"{c}_at")]
    return edits.groupBy("problem_id").agg(*aggs)


def apply_tag_state(bank: DataFrame, state: DataFrame) -> DataFrame:
    new = state.select("problem_id", *[F.col(c).alias(f"_new_{c}") for c in TAG_COLUMNS],
                       *[F.col(f"{c}_at") for c in TAG_COLUMNS])
    joined = bank.select("problem_id", *TAG_COLUMNS).join(new, "problem_id", "left")
    return joined.select(
        "problem_id",
        *[F.when(F.col(f"{c}_at").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in TAG_COLUMNS],
    )


def stream_tag_merge(spark: SparkSession, bank: DataFrame, folder: str, file_glob: str, checkpoint: str,
                     out_dir: str, merge_after: int = MERGE_AFTER) -> DataFrame:
    """Apply a stream of tag edits to the bank; returns the bank's tag columns after all edits so far.

    Edits naming problems outside the bank are dropped by a stream-static
    semi join before they reach the state.
    """
    schema = spark.read.parquet(os.path.join(folder, file_glob)).schema
    edits = M.normalized_edits(file_stream(spark, folder, file_glob, schema))
    known = edits.join(bank.select("problem_id"), "problem_id", "left_semi")
    run_to_end(tag_state(known), checkpoint, out_dir)
    return apply_tag_state(bank, latest_rows(spark, out_dir, ["problem_id"], merge_after))


# Page ingest


def _ingest_batch(attempts: DataFrame, catalog: DataFrame, out_dir: str):
    def process(pages: DataFrame, batch_id: int) -> None:
        extracted = X.write_extraction(X.extract_pages(pages), scratch_path(pages.sparkSession, "extracted-pages"))
        keys = pages.select("run_key", "url").distinct()
        tried = attempts.join(keys, ["run_key", "url"], "left_semi")
        outcomes = I.page_outcomes(tried, I.archived_extraction(extracted), catalog)
        records = I.problem_records(I.with_texts(I.newest_pages(outcomes), extracted), catalog)
        records.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))
    return process


def incremental_ingest(spark: SparkSession, bank: DataFrame, attempts: DataFrame, catalog: DataFrame,
                       folder: str, file_glob: str, checkpoint: str, out_dir: str,
                       merge_after: int = MERGE_AFTER) -> DataFrame:
    """Fold archived pages, read as a stream, into the bank; newest fetch wins per problem.

    Each micro-batch appends the newest accepted record per problem it saw;
    the bank is merged from the newest record per problem over all batches,
    which is what the batch ingest merges, whatever the arrival order.  Past
    batches are read as one base (see ``current_rows``).
    """
    schema = spark.read.parquet(os.path.join(folder, file_glob)).schema
    pages = file_stream(spark, folder, file_glob, schema).select(
        "page_id", "run_key", "url", "snapshot_path", "fetched_at", "html"
    )
    query = (
        pages.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(_ingest_batch(attempts, catalog, out_dir))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return I.upsert_problems(bank, current_rows(spark, out_dir, I.newest_records, merge_after))

