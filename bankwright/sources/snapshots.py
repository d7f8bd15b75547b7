"""Frozen training snapshots: Parquet by split, with a manifest beside the data.

A snapshot is a folder with a time-stamped name.  Its manifest holds the
feature version, row counts and the years of each split, so that a training
run can say what it was trained on, and reads only the splits that it needs.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import splits as S
from .archive import load_snapshot

STAMP = "%Y%m%dT%H%M%SZ"


def write_snapshot(
    snapshot: DataFrame,
    root: str,
    feature_version: str,
    now: dt.datetime,
    train_end_year: int = S.DEFAULT_TRAIN_END_YEAR,
    validation_years: Sequence[int] = S.DEFAULT_VALIDATION_YEARS,
    test_years: Sequence[int] = S.DEFAULT_TEST_YEARS,
) -> str:
    """Write ``snapshot`` below ``root`` and return the new folder's path; a snapshot of that time must not exist."""
    path = os.path.join(root, f"training_snapshot_{feature_version}_{now.strftime(STAMP)}")
    snapshot.write.partitionBy("split_name").parquet(os.path.join(path, "data"))
    counts = {r.split_name: r["count"] for r in read_snapshot(snapshot.sparkSession, path).groupBy("split_name").count().collect()}
    manifest = {
        "feature_version": feature_version,
        "created_at": now.isoformat(),
        "rows": sum(counts.values()),
        "split_counts": counts,
        "train_end_year": train_end_year,
        "validation_years": list(validation_years),
        "test_years": list(test_years),
        "columns": snapshot.columns,
    }
    text = snapshot.sparkSession.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "manifest string")
    text.coalesce(1).write.text(os.path.join(path, "manifest"))
    return path


def read_manifest(spark: SparkSession, path: str) -> dict:
    """The manifest of a snapshot; empty for a snapshot without one."""
    try:
        lines = spark.read.text(os.path.join(path, "manifest")).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return json.loads(lines[0][0]) if lines else {}


def read_snapshot(spark: SparkSession, path: str, splits: Sequence[str] | None = None) -> DataFrame:
    """A snapshot's rows, optionally of some splits, whose folders alone are then read.

    Also reads a bare Parquet or CSV snapshot, which has no manifest.
    """
    manifest = read_manifest(spark, path)
    name = os.path.basename(path.rstrip("/"))
    bare = "." in name and name.rsplit(".", 1)[1].lower() in ("csv", "parquet")
    rows = load_snapshot(spark, path if bare else os.path.join(path, "data"))
    if splits is not None:
        rows = rows.where(F.col("split_name").isin(*splits))
    return rows.select(*manifest["columns"]) if manifest else rows


def split_version(manifest: dict) -> str:
    """The text that a model run stores about its splits; years that a manifest lacks are unknown."""
    return S.split_version(manifest.get("train_end_year", "unknown"), manifest.get("validation_years", ()), manifest.get("test_years", ()))
