"""Shared building blocks: size-checked broadcast, scalable ranking, latest-row picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_path

# Largest side, in rows, that a join may broadcast after checking its size.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; otherwise leave the choice to the planner.

    Used for dimension tables such as the contest catalog, whose size is bounded
    by the number of contest types, so the count is cheap.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def _order_col(name: str, ascending: bool) -> Column:
    return F.col(name).asc_nulls_first() if ascending else F.col(name).desc_nulls_last()


def ranked(df: DataFrame, order: Sequence[tuple[str, bool]], name: str = "position") -> DataFrame:
    """Add a 1-based position over the whole frame, with the work spread evenly.

    ``order`` is a list of (column, ascending); it should end in a unique
    column so that the order, and so the numbering, is total.  Rows are
    range-partitioned on the full order (Spark samples the keys to choose the
    boundaries, so a leading value shared by a third of the rows still spreads
    over many tasks), sorted inside each range and numbered there.  Each
    range's offset is a running sum over per-range counts, a table with one
    row per range, which is broadcast back: its size is the partition count.
    """
    cols = [_order_col(c, a) for c, a in order]
    # An explicit count fixes the ranges, so the count and the numbering read the same ones.
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = df.repartitionByRange(parts, *cols)
    # monotonically_increasing_id holds the partition id in its upper 31 bits
    # and the row's place in its partition in the lower 33.
    tagged = spread.sortWithinPartitions(*cols).withColumn("_range", F.spark_partition_id()).withColumn(
        "_in_range", F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("long"), 33)
    )
    # Boundaries are sampled, and a second run may sample others, so the ranges are written once and read for both uses.
    path = scratch_path(df.sparkSession, "ranked")
    tagged.write.parquet(path)
    tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    counts = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_range_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_range").alias("_r"), F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_offset")
    )
    return (
        tagged.join(F.broadcast(offsets), F.col("_range") == F.col("_r"), "inner")
        .withColumn(name, (F.col("_offset") + F.col("_in_range") + 1).cast("int"))
        .drop("_range", "_in_range", "_r", "_offset")
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per key: the first by ``order`` (put the newest first).

    A window with a row-number filter is planned as a group-limited window, so
    each task keeps only its best row per key before the shuffle result is used.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def nan_low(c: str) -> Column:
    """Sort key that ranks NULL and NaN below every number (use with desc)."""
    col = F.col(c)
    return F.when(col.isNull() | F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def spread_for_python(df: DataFrame) -> DataFrame:
    """Give a Python stage at least one input partition per core.

    A large table already arrives in many splits and is left alone (no
    shuffle).  A table stored as a few big files or row groups would put a
    per-row Python pass on a few cores, so it is spread round-robin first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
