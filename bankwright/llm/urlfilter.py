"""Accept or reject URLs: by domain rules, else by how their characters run.

Two Markov models of variable order, one of accepted and one of rejected
URLs, give each character its likelihood after the characters before it.  An
order that has seen little is smoothed with the next lower one (Witten-Bell).
The mean log ratio of both over a URL's characters decides, at the threshold
that tells the training URLs apart best.  All of it is column expressions.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .frames import free_name, stored

# Characters a model looks at: the one scored and those before it.
ORDER = 4
_KNOWN = string.ascii_lowercase + string.digits + "./-_"
# Symbols of the models: the known characters, one for all others, and a start and end mark.
SYMBOLS = len(_KNOWN) + 3
# Steps of the threshold search.
STEP = 0.01

Rule = tuple[str, str, str]
#: (verdict, host, path): a rule fits the host and all its subdomains where the path starts with the rule's.
RULES: tuple[Rule, ...] = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both empty for null and for text without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule that fits, written as host and path, and its verdict; null if none fits."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        name = F.when(fits, F.lit(domain + start)).otherwise(name)
        verdict = F.when(fits, F.lit(kind)).otherwise(verdict)
    return name, verdict


def _grams(urls: DataFrame) -> DataFrame:
    """A row for each character of each URL: the ORDER symbols that end with it."""
    symbols = F.regexp_replace(F.lower("address"), f"[^{_KNOWN.replace('-', '')}-]", "~")
    marked = F.concat(F.lit("^" * (ORDER - 1)), symbols, F.lit("$"))
    at = F.explode(F.sequence(F.lit(1), F.length(marked) - (ORDER - 1)))
    return urls.withColumn("marked", marked).select("address", "verdict", "marked", at.alias("at")).select(
        "address", "verdict", F.expr(f"substring(marked, at, {ORDER})").alias("gram")
    )


def _ratios(grams: DataFrame) -> DataFrame:
    """(gram, ratio): log likelihood of the last symbol after the others, accepted less rejected.

    There are at most SYMBOLS ** ORDER grams, however many URLs there are.
    """
    kinds = ("allow", "block")
    counted = stored(
        grams.groupBy("gram").agg(*[F.sum((F.coalesce("verdict", F.lit("")) == k).cast("long")).alias(k) for k in kinds]), "url-grams"
    )
    totals = counted.agg(*[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in kinds]).first()
    out = counted.withColumns({f"p_{k}": F.lit(1.0 / SYMBOLS) for k in kinds})
    last = F.substring("gram", ORDER, 1)
    for n in range(1, ORDER + 1):
        # The last n symbols, and the n - 1 that come before the last.
        tail = out.withColumns({"tail": F.substring("gram", ORDER - n + 1, n), "context": F.substring("gram", ORDER - n + 1, n - 1)})
        for k in kinds:
            seen = F.sum(k).over(Window.partitionBy("tail"))
            if n == 1:
                after, kinds_after = F.lit(totals[k]), F.lit(SYMBOLS)
            else:
                context = Window.partitionBy("context")
                after = F.sum(k).over(context)
                kinds_after = F.greatest(F.size(F.collect_set(F.when(F.col(k) > 0, last)).over(context)), F.lit(1))
            tail = tail.withColumn(f"p_{k}", (seen + kinds_after * F.col(f"p_{k}")) / (after + kinds_after))
        out = tail.drop("tail", "context")
    return stored(out.select("gram", (F.log("p_allow") - F.log("p_block")).alias("ratio")), "url-ratios")


def _threshold(scored: DataFrame) -> float:
    """The score that parts accepted from rejected training URLs with the best mean accuracy; 0 without either."""
    step = F.round(F.col("score") / STEP).cast("int").alias("step")
    counts = scored.where("verdict is not null and score is not null").groupBy(step)
    rows = counts.agg(F.sum((F.col("verdict") == "allow").cast("long")), F.sum((F.col("verdict") == "block").cast("long"))).collect()
    accepted, rejected = sum(r[1] for r in rows), sum(r[2] for r in rows)
    if not accepted or not rejected:
        return 0.0
    rows = sorted(map(tuple, rows))
    best, at, below, caught = 1.0, rows[0][0], 0, 0
    for (place, a, r), after in zip(rows, [*rows[1:], rows[-1]], strict=True):
        below, caught = below + a, caught + r
        if (rate := 1 - below / accepted + caught / rejected) > best:
            best, at = rate, (place + after[0]) / 2
    return at * STEP


def judge_urls(pages: DataFrame, *, url: str = "url", rules: Sequence[Rule] = RULES, keep: list[str] | None = None, names: Sequence[str] = ("host", "path", "rule", "verdict", "score")) -> DataFrame:
    """Add each URL's host, path, rule, verdict (``allow`` or ``block``) and model score.

    The models learn from all distinct addresses (host and path) that a rule
    decides, and judge the others.  An address without characters has score 0.
    Columns of the same names are replaced.
    """
    keep = [c for c in (pages.columns if keep is None else keep) if c.lower() not in {n.lower() for n in names}]
    inner = [free_name(pages, f"_{n}") for n in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col(url))
    judged = pages.select(*keep, host.alias(inner[0]), path.alias(inner[1]))
    rule, verdict = rule_for(F.col(inner[0]), F.col(inner[1]), rules)
    judged = judged.select("*", rule.alias(inner[2]), verdict.alias(inner[3]))
    urls = judged.groupBy(F.concat(inner[0], inner[1]).alias("address")).agg(F.min(inner[3]).alias("verdict")).where("address <> ''")
    grams = _grams(urls)
    mean = grams.join(_ratios(grams), "gram").groupBy("address").agg(F.avg("ratio").alias("score"), F.min("verdict").alias("verdict"))
    scored = stored(mean, "url-scores")
    threshold = _threshold(scored)
    own, score = free_name(judged, "_address"), free_name(judged, "_score")
    scores = scored.select(F.col("address").alias(own), F.col("score").alias(score))
    out = judged.join(scores, F.concat(inner[0], inner[1]) == F.col(own), "left")
    points = F.coalesce(score, F.lit(0.0))
    decided = F.coalesce(F.col(inner[3]), F.when(points >= threshold, "allow").otherwise("block"))
    return out.select(*keep, *[F.col(c).alias(n) for c, n in zip(inner[:3], names, strict=False)], decided.alias(names[3]), points.alias(names[4]))
