"""Prepare the documents for training a language model, stage by stage.

Quality rules drop junk, one document of each group of near duplicates stays,
documents contaminated by benchmark passages go, sources are mixed to their
target weights, and the result is written as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bankwright.llm import decisionlist, decontaminate, jaccard, mixture, tokenfiles
from bankwright.llm.frames import read_table, stored
from bankwright.llm.queries import tokenizer_path
from bankwright.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return decisionlist.keep_good(docs, read_table(spark, tables_dir, "labels"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard.keep_one(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that benchmark passages do not contaminate."""
    return decontaminate.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The words that the mix takes, as documents; one taken twice comes twice."""
    return mixture.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Per document its place in the token files, its number of ids and their checksum."""
    path = scratch_path(spark, "corpus-tokens")
    # Workers still hold memory of the stages before.
    tokenfiles.write_tokens(docs, path, tokenizer_path(), remembered=150_000)
    return tokenfiles.with_checksums(tokenfiles.read_tokens(spark, path))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a folder; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
