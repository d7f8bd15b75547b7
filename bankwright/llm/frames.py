"""Small DataFrame helpers that the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ..session import scratch_path, ship_package


def with_arrow_columns(
    df: DataFrame,
    fields: Sequence[StructField],
    compute: Callable[[pa.RecordBatch], Sequence[pa.Array]],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add columns that ``compute`` makes from each Arrow batch; one output row per input row.

    ``keep`` names the input columns to return (all by default).  Leaving out
    the text keeps it from being sent back from the Python workers.  An input
    column with the name of an added one is replaced.
    """
    ship_package(df.sparkSession)
    added = {f.name.lower() for f in fields}
    keep = [c for c in (df.columns if keep is None else keep) if c.lower() not in added]
    schema = StructType([df.schema[c] for c in keep] + list(fields))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + list(compute(batch)), names=names)

    return df.mapInArrow(run, schema)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores before it until no column of ``df`` has that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then read files that outlive any executor, and do not run the
    work behind ``df`` again.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
