"""Learned decision lists: ordered rules of threshold conditions that mark low quality.

Sequential covering learns one rule at a time on labelled statistics.  A rule
grows by the condition that best raises its share of low-quality rows, is
pruned on rows kept aside, and joins the list if it is precise enough there;
the rows it covers then leave.  The list becomes one Spark ``CASE WHEN``, so
that scoring needs no Python.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import textstats
from .frames import free_name

# Labelled rows that the rules are learned from, at most.
TRAINING_ROWS = 20_000
# Share of low-quality rows that a rule must reach on the rows kept aside.
PRECISION = 0.95
MAX_CONDITIONS = 4
# Rows a rule must cover, in growing and aside each.
LEAST_COVERED = 3


@dataclass(frozen=True)
class Condition:
    """``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, table: Mapping[str, np.ndarray]) -> np.ndarray:
        values = table[self.statistic]
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def covered(rule: Rule, table: Mapping[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(table.values()))), dtype=bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def _best_condition(table: Mapping[str, np.ndarray], bad: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the greatest information gain over the rows given."""
    total, n = bad.sum(), len(bad)
    before = np.log2(total / n)
    best: tuple[float, Condition | None] = (1e-9, None)
    for name, values in table.items():
        order = np.argsort(values, kind="stable")
        v, hits = values[order], np.cumsum(bad[order])
        cut = np.flatnonzero(v[1:] > v[:-1])
        if not len(cut):
            continue
        below, rows_below = hits[cut], cut + 1
        for above, p, r in ((False, below, rows_below), (True, total - below, n - rows_below)):
            gain = p * (np.log2(np.maximum(p, 1e-9) / r) - before)
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                best = (float(gain[k]), Condition(name, above, float((v[cut[k]] + v[cut[k] + 1]) / 2)))
    return best


def _grow(table: Mapping[str, np.ndarray], bad: np.ndarray) -> Rule:
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS and bad.any() and not bad.all():
        _, condition = _best_condition(table, bad)
        if condition is None:
            break
        rule += (condition,)
        inside = condition.holds(table)
        table, bad = {k: v[inside] for k, v in table.items()}, bad[inside]
    return rule


def _precision(rule: Rule, table: Mapping[str, np.ndarray], bad: np.ndarray) -> tuple[float, int]:
    inside = covered(rule, table)
    return float(bad[inside].sum() / max(inside.sum(), 1)), int(inside.sum())


def learn(table: Mapping[str, np.ndarray], bad: np.ndarray, precision: float = PRECISION, seed: int = 7) -> list[Rule]:
    """Rules that mark the ``bad`` rows, in the order learned; none if too few rows are bad."""
    aside = np.random.default_rng(seed).random(len(bad)) < 1 / 3
    rules: list[Rule] = []
    while (grow := ~aside & True).any() and bad[grow].sum() >= LEAST_COVERED and bad[aside].sum() >= LEAST_COVERED:
        held = {k: v[aside] for k, v in table.items()}
        rule = _grow({k: v[grow] for k, v in table.items()}, bad[grow])
        if not rule:
            break
        # Prune: keep the shortest beginning of the rule that is as precise aside as any.
        scores = [_precision(rule[:k], held, bad[aside]) for k in range(1, len(rule) + 1)]
        best = max(s for s, _ in scores)
        k = next(k for k, (s, _) in enumerate(scores) if s >= best - 0.01)
        rule = rule[: k + 1]
        if scores[k][0] < precision or scores[k][1] < LEAST_COVERED:
            break
        rules.append(rule)
        rest = ~covered(rule, table)
        table, bad, aside = {k: v[rest] for k, v in table.items()}, bad[rest], aside[rest]
    return rules


def as_column(rules: Sequence[Rule], statistics: Mapping[str, Column]) -> Column:
    """The list as one conditional expression: the number of the first rule that holds, else null."""
    out = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        holds = F.lit(True)
        for c in rules[number - 1]:
            value = statistics[c.statistic]
            holds &= value > F.lit(c.threshold) if c.above else value <= F.lit(c.threshold)
        out = F.when(holds, F.lit(number)).otherwise(out)
    return out


def fit(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", max_rows: int = TRAINING_ROWS) -> list[Rule]:
    """Learn rules from at most ``max_rows`` labelled rows, chosen by a hash of their id.

    ``labels`` has doc_id and quality (0 low, 1 good); rows without a quality
    are left out.  The rows chosen, a bounded number, are broadcast to pick
    their texts from ``docs``.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("_labelled"), F.col("quality").alias("_quality"))
        .where("_labelled is not null and _quality is not null")
        .orderBy(F.xxhash64("_labelled"), "_labelled", "_quality")
        .limit(max_rows)
    )
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    sample = texts.join(F.broadcast(chosen), F.col("_id") == F.col("_labelled")).select("_id", "_text", "_quality")
    stats = textstats.with_counts(sample, "_text", ["_id", "_quality"])
    names = textstats.ratios()
    rows = stats.select("_id", "_quality", *[c.alias(k) for k, c in names.items()]).toArrow().to_pandas()
    rows = rows.sort_values(["_id", "_quality"]).reset_index(drop=True)
    return learn({k: rows[k].to_numpy(np.float64) for k in names}, rows["_quality"].to_numpy() == 0)


def base_failed(prefix: str = "", least_words: int = 50, most_repeated: int = 50) -> Column:
    """Fewer than ``least_words`` words, or over ``most_repeated`` percent of them in repeated three-word windows."""
    words, repeated = F.col(f"{prefix}n_words"), F.col(f"{prefix}n_repeat_words")
    return (words < least_words) | (repeated * 100 > words * most_repeated)


def judge(docs: DataFrame, rules: Sequence[Rule], *, text: str = "text", keep: list[str] | None = None, prefix: str = "") -> DataFrame:
    """Add COUNTS, ``base_failed``, ``rule`` (the number of the first rule that holds, or null) and ``kept``.

    ``prefix`` goes before the names added.  Null and empty texts have no
    words and so fail the base rule.
    """
    counted = textstats.with_counts(docs, text, keep, prefix)
    failed, rule = f"{prefix}base_failed", f"{prefix}rule"
    return (
        counted.withColumn(failed, base_failed(prefix))
        .withColumn(rule, as_column(rules, textstats.ratios(prefix)))
        .withColumn(f"{prefix}kept", ~F.col(failed) & F.col(rule).isNull())
    )


def keep_good(docs: DataFrame, labels: DataFrame, *, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the base rule and the learned rules keep, with their columns unchanged."""
    prefix = free_name(docs, "_quality_") + "_"
    judged = judge(docs, fit(docs, labels, text=text), text=text, prefix=prefix)
    return judged.where(F.col(f"{prefix}kept")).select(*docs.columns)
