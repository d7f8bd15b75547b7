"""Keyed merges of a batch into a stored table, written as joins.

Plain Parquet has no MERGE, so each merge is a pure function
``(target, batch) -> merged table``.  Callers write the result to a new
location and never overwrite a path the plan is still reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import keys as K
from ..functions import text as T

NEW_CONTEST_SOURCE = "Contest Wiki"


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    now,
    insert_defaults: dict[str, Column] | None = None,
    stamp_from: str | None = None,
    newest_by: str | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``target`` by ``keys``.

    Columns the batch supplies overwrite the stored value, NULL included;
    columns it does not supply keep the stored value (or take
    ``insert_defaults`` for new keys).  ``created_at`` is set on insert and
    kept on update; ``updated_at`` is set on insert and moves only when a
    supplied value changed.  The time written is ``now``, or, with
    ``stamp_from``, that batch column of each row (for example the fetch time
    of the page a record came from), which keeps replays deterministic.  A batch
    row whose ``newest_by`` value is lower than the stored one changes nothing.
    The result carries a ``created`` flag.
    """
    keys = list(keys)
    insert_defaults = insert_defaults or {}
    supplied = [c for c in batch.columns if c not in keys]
    now_col = F.col(f"_new_{stamp_from}") if stamp_from else F.lit(now).cast("timestamp")
    t = target.withColumn("_in_target", F.lit(True))
    b = batch.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in supplied], F.lit(True).alias("_in_batch"))
    joined = t.join(b, keys, "full_outer")
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    if newest_by:
        in_batch &= ~F.coalesce(F.col(f"_new_{newest_by}") < F.col(newest_by), F.lit(False))
    created = F.col("_in_target").isNull()
    changed = None
    out_cols = []
    for c in target.columns:
        if c in keys:
            out_cols.append(F.col(c))
        elif c in supplied:
            differs = ~F.col(c).eqNullSafe(F.col(f"_new_{c}"))
            changed = differs if changed is None else changed | differs
            out_cols.append(F.when(in_batch, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "created_at":
            out_cols.append(F.when(created, now_col).otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            continue
        elif c in insert_defaults:
            out_cols.append(F.when(created, insert_defaults[c]).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    changed = changed if changed is not None else F.lit(False)
    if "updated_at" in target.columns:
        moved = F.when(created | (in_batch & changed), now_col).otherwise(F.col("updated_at"))
        out_cols.append(moved.alias("updated_at"))
    return joined.select(*out_cols, created.alias("created"))


def frontier_contest_batch(frontier_contests: DataFrame) -> DataFrame:
    """Distinct contests of a crawl frontier as contest rows."""
    return frontier_contests.select(
        K.contest_key("year", "contest_type").alias("contest_key"),
        "contest_type",
        F.col("year").cast("int").alias("year"),
        K.contest_variant("year", "contest_type").alias("variant"),
        F.col("problems").cast("int").alias("num_problems"),
    ).dropDuplicates(["contest_key"])


def upsert_contests(contests: DataFrame, batch: DataFrame, now) -> DataFrame:
    """Merge frontier contests into the contest table; new keys get the wiki as source."""
    return upsert(contests, batch, ["contest_key"], now, {"source": F.lit(NEW_CONTEST_SOURCE)})


TAG_COLUMNS = ("primary_topic", "secondary_topics", "techniques")


def normalized_edits(tags: DataFrame) -> DataFrame:
    """Tag edits with topics trimmed and lower-cased; list order is kept."""
    return tags.select(
        "problem_id", "tagged_at", "editor",
        T.normalize_topic("primary_topic").alias("primary_topic"),
        F.transform("secondary_topics", lambda x: T.normalize_topic(x)).alias("secondary_topics"),
        "techniques",
    )


def latest_tag_values(edits: DataFrame) -> DataFrame:
    """Per problem and tag column, the value of the newest edit that supplied it; of tied edits, the greatest value.

    ``max_by`` skips rows whose ordering value is NULL, so a NULL (not
    supplied) column never wins.  It is a partial aggregate: each task keeps
    one candidate per problem, so a problem edited very often costs no more
    shuffle than any other.
    """
    aggs = []
    for c in TAG_COLUMNS:
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct("tagged_at", c))).alias(c))
        aggs.append(F.max(F.when(F.col(c).isNotNull(), F.col("tagged_at"))).alias(f"{c}_at"))
    return edits.groupBy("problem_id").agg(*aggs)


def apply_problem_tags(problems: DataFrame, tags: DataFrame) -> DataFrame:
    """Bank problems with the newest supplied tag values applied; unknown problems' edits are ignored."""
    latest = latest_tag_values(normalized_edits(tags))
    new = latest.select("problem_id", *[F.col(c).alias(f"_new_{c}") for c in TAG_COLUMNS],
                        *[F.col(f"{c}_at") for c in TAG_COLUMNS])
    joined = problems.select("problem_id", *TAG_COLUMNS).join(new, "problem_id", "left")
    tagged = None
    cols = []
    for c in TAG_COLUMNS:
        has = F.col(f"{c}_at").isNotNull()
        tagged = has if tagged is None else tagged | has
        cols.append(F.when(has, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
    return joined.select("problem_id", *cols, tagged.alias("tagged"))


def unknown_problem_edits(tags: DataFrame, problems: DataFrame) -> DataFrame:
    """Tag edits naming problems that are not in the bank (kept aside, not applied)."""
    return tags.join(problems.select("problem_id"), "problem_id", "left_anti")


def merge_tags_into_bank(problems: DataFrame, tags: DataFrame, now) -> DataFrame:
    """The full bank row layout after applying tag edits; updated_at moves where a tag changed."""
    applied = apply_problem_tags(problems, tags).select(
        "problem_id", *[F.col(c).alias(f"_t_{c}") for c in TAG_COLUMNS], "tagged"
    )
    joined = problems.join(applied, "problem_id", "inner")
    changed = None
    for c in TAG_COLUMNS:
        d = ~F.col(c).eqNullSafe(F.col(f"_t_{c}"))
        changed = d if changed is None else changed | d
    cols = []
    for c in problems.columns:
        if c in TAG_COLUMNS:
            cols.append(F.col(f"_t_{c}").alias(c))
        elif c == "updated_at":
            cols.append(F.when(changed, F.lit(now).cast("timestamp")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
