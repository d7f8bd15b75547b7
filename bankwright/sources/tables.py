"""Reading the bank's Parquet tables.

Each table lives at ``<tables_dir>/<name>.parquet``.  Readers return lazy
DataFrames, so a later ``select`` or ``where`` is pruned and pushed into the
Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "contest_catalog",
    "crawl_runs",
    "fetch_attempts",
    "wiki_pages",
    "bank_contests",
    "bank_problems",
    "problem_tags",
    "model_registry",
    "model_scores",
    "paper_requests",
    "bank_papers",
    "bank_paper_items",
)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazily read one table of the bank."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Attribute access to the tables of one folder: ``Tables(spark, d).bank_problems``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
