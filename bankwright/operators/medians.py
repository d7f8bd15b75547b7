"""Exact medians of many inputs, without ever holding all values of one in a task.

An order statistic is found by narrowing: approximate quantiles cut the range
that still holds it into cells, the cells are counted exactly, and the search
goes on in the one cell that holds the wanted rank.  Counting is a partial
aggregate, so repeated values and skew cost nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values of one input that are sorted in one task, at most; above, the range is narrowed first.
SORTED_VALUES = 10_000
CELLS = 64


@dataclass(frozen=True)
class _Search:
    """Where the value of a 0-based ``rank`` among an input's values lies: strictly between ``low`` and ``high``."""

    name: str
    rank: int
    inside: int
    below: int = 0
    low: float | None = None
    high: float | None = None


def _within(values: DataFrame, searches: Sequence[_Search]) -> DataFrame:
    """(number, value) of the values that each search still has to look at."""
    rows = [(i, s.name, s.low, s.high) for i, s in enumerate(searches)]
    ranges = values.sparkSession.createDataFrame(rows, "number int, name string, low double, high double")
    inside = (F.col("low").isNull() | (F.col("value") > F.col("low"))) & (F.col("high").isNull() | (F.col("value") < F.col("high")))
    # One or two rows per input.
    return values.join(F.broadcast(ranges), "name").where(inside).select("number", "value")


def _narrowed(values: DataFrame, searches: Sequence[_Search]) -> tuple[dict[_Search, float], dict[_Search, _Search]]:
    """One pass over all searches: those that met their value, and the smaller ranges of the others."""
    inside = _within(values, searches)
    steps = [i / CELLS for i in range(CELLS + 1)]
    edges = inside.groupBy("number").agg(F.array_distinct(F.percentile_approx("value", steps, 100 * CELLS)).alias("edges"))
    edges = dict(edges.collect())
    frame = values.sparkSession.createDataFrame(list(edges.items()), "number int, edges array<double>")
    # Even cells lie between two edges, odd ones are an edge itself.
    cell = 2 * F.size(F.filter("edges", lambda e: e < F.col("value"))) + F.array_contains("edges", F.col("value")).cast("int")
    counted = inside.join(F.broadcast(frame), "number").groupBy("number", cell.alias("cell")).count().collect()
    found, smaller = {}, {}
    for number, search in enumerate(searches):
        below = search.below
        for cell_number, n in sorted((r.cell, r["count"]) for r in counted if r.number == number):
            if search.rank < below + n:
                break
            below += n
        at, own = cell_number // 2, edges[number]
        if cell_number % 2:
            found[search] = own[at]
        else:
            low, high = own[at - 1] if at else search.low, own[at] if at < len(own) else search.high
            smaller[search] = replace(search, inside=n, below=below, low=low, high=high)
    return found, smaller


def exact_medians(values: DataFrame) -> dict[str, tuple[float, int]]:
    """name -> (median, number of values) over the rows (name, value); null and NaN values are left out.

    The median of an even number of values is the mean of the middle two.
    Names without values are missing from the result.
    """
    values = values.select(F.col("name").cast("string").alias("name"), F.col("value").cast("double").alias("value"))
    values = values.where(F.col("value").isNotNull() & ~F.isnan("value"))
    counts = {r.name: r["count"] for r in values.groupBy("name").count().collect()}
    open_ = {(name, rank): _Search(name, rank, n) for name, n in counts.items() for rank in {(n - 1) // 2, n // 2}}
    solved: dict[tuple[str, int], float] = {}
    while wide := [s for s in open_.values() if s.inside > SORTED_VALUES]:
        found, smaller = _narrowed(values, wide)
        for search, value in found.items():
            solved[search.name, search.rank] = value
            del open_[search.name, search.rank]
        open_.update({(s.name, s.rank): s for s in smaller.values()})
    if last := list(open_.values()):
        places = values.sparkSession.createDataFrame([(i, s.rank - s.below) for i, s in enumerate(last)], "number int, place int")
        listed = _within(values, last).groupBy("number").agg(F.sort_array(F.collect_list("value")).alias("sorted"))
        for number, value in listed.join(F.broadcast(places), "number").select("number", F.get("sorted", "place")).collect():
            solved[last[number].name, last[number].rank] = value
    return {name: ((solved[name, (n - 1) // 2] + solved[name, n // 2]) / 2, n) for name, n in counts.items()}


def listed_values(frame: DataFrame, inputs: dict[str, F.Column]) -> DataFrame:
    """The rows (name, value) of several columns, as ``exact_medians`` takes them."""
    pairs = [F.struct(F.lit(name).alias("name"), c.cast("double").alias("value")) for name, c in inputs.items()]
    return frame.select(F.explode(F.array(*pairs)).alias("pair")).select("pair.*")
