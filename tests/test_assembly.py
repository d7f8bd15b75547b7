"""Paper assembly end to end on small made-up pools, against brute force.

The pools go through the Spark pruning windows and the per-request search;
brute force sees the whole pool.
"""

import json
import random

import pytest
from bankwright.plans import assembly as plans

from .test_papersearch import NO_MAX, brute_force

CAND_SCHEMA = (
    "name string, problem_id string, rate double, difficulty double, weight double, minutes double, "
    "primary_topic string, techniques array<string>"
)


def _pools(seed: int, requests: int):
    rng = random.Random(seed)
    req_rows, cand_rows, bound_rows = [], [], []
    for r in range(requests):
        name = f"paper-{r}"
        size = rng.randint(3, 9)
        n = rng.randint(1, 4)
        budget = rng.choice([5, 8, 12, 100])
        req_rows.append((name, n, budget))
        for i in range(size):
            techniques = rng.choice([[], [], ["casework"], ["casework", "symmetry"], ["symmetry", "casework"]])
            cand_rows.append((
                name, f"p{i:02d}", None, 1.0, rng.choice([0.5, 0.75, 0.9, 1.0]), rng.choice([2.0, 3.0, 4.5]),
                rng.choice([None, "algebra", "geometry"]), techniques,
            ))
        if rng.random() < 0.5:
            bound_rows.append((name, "algebra", rng.randint(0, 2), rng.choice([None, 1, 2])))
        if rng.random() < 0.3:
            bound_rows.append((name, "topology", 1, None))
    return req_rows, cand_rows, bound_rows


def _expected(req, cands, bounds):
    out = {}
    for name, n, budget in req:
        pool = [c for c in cands if c[0] == name]
        active = [b for b in bounds if b[0] == name and any(c[6] == b[1] for c in pool)]
        topics = {b[1]: i + 1 for i, b in enumerate(active)}
        lo = [0] + [b[2] or 0 for b in active]
        hi = [NO_MAX] + [b[3] if b[3] is not None else NO_MAX for b in active]
        groups = [tuple(c[7]) if c[7] else ("#", c[1]) for c in pool]
        gid = {g: i for i, g in enumerate(dict.fromkeys(groups))}
        if len(pool) < n:
            out[name] = ("not_enough_candidates", None)
            continue
        best = brute_force(
            [c[4] for c in pool], [c[5] for c in pool], [c[1] for c in pool], [gid[g] for g in groups],
            [topics.get(c[6], 0) for c in pool], n, budget, lo, hi,
        )
        out[name] = ("infeasible", None) if best is None else ("assembled", best)
    return out


def test_candidates_are_listed_per_request_last(spark, sf_small):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plans.candidates(session, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan
    assert plan.index("BroadcastHashJoin") < plan.index("SortMergeJoin")
