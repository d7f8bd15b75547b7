"""Exact choice of one exam paper from a candidate pool.

Runs inside ``applyInPandas``, once per request, on a pool that Spark has
already cut down (see ``operators.assembly``).  The problem: pick exactly
``n`` candidates maximizing total weight, with total minutes within the
budget, at most one candidate per non-empty technique group, and per bounded
topic a count within [min, max].  Among equal totals (compared rounded to 9
places) the smaller total minutes wins, then the lexicographically smallest
ascending id list.

Two steps:

1. Dominance pruning.  In a *class* (a bounded topic, or one shared class
   for all other candidates), candidate d dominates c when d takes no more
   minutes and comes first by (weight desc, minutes, id).  c is dropped if a
   dominator shares its technique group, or dominators span ``n`` distinct
   groups: in any paper holding c, some dominator is then free to replace it
   without breaking a constraint or worsening the result.
2. Depth-first branch and bound over the survivors, ordered by reduced cost
   ``w - lam * m`` with ``lam`` the Lagrange multiplier of the time budget at
   the root.  The bound is the better of the plain top-r weights and that
   Lagrangian bound, both within the topic limits; a subtree is also cut when
   its cheapest completion overruns the budget or cannot meet a topic minimum.  On the branch that
   skips a candidate, every undecided candidate it dominates is banned (the
   same exchange argument), which removes the many equivalent papers that
   equal weights and minutes would otherwise make the search visit.
"""

from __future__ import annotations

import sys
from bisect import bisect_left, bisect_right, insort

import numpy as np

ROUND = 9
# Finer than ROUND, so that the sum of a whole paper's weights still rounds right.
WEIGHT_ROUND = 12
EPS = 1e-9


def rivals(weights, minutes, ids, groups, classes) -> list[tuple[int, int]]:
    """(candidate, rivals) in preference order: how many technique groups of its class hold a dominator of it.

    ``groups`` holds a group number per candidate, unique for candidates
    without techniques; ``classes`` a class number per candidate.  Left out
    are candidates that one of their own group dominates and those whose
    minutes are NaN, which fit no paper.
    """
    timed = np.flatnonzero(~np.isnan(minutes)).tolist()
    found = []
    # Per class: each group's least minutes among the candidates so far, and all of these in order.
    least_by_class: dict[int, tuple[dict, list]] = {}
    for i in sorted(timed, key=lambda i: (-weights[i], minutes[i], ids[i])):
        least, in_order = least_by_class.setdefault(classes[i], ({}, []))
        group, time = groups[i], minutes[i]
        own = least.get(group)
        if own is None or own > time + EPS:
            found.append((i, bisect_right(in_order, time + EPS)))
        if own is None or time < own:
            if own is not None:
                del in_order[bisect_left(in_order, own)]
            least[group] = time
            insort(in_order, time)
    return found


def prune(weights, minutes, ids, groups, classes, n: int) -> np.ndarray:
    """Indices of candidates that survive dominance pruning, in preference order."""
    found = rivals(weights, minutes, ids, groups, classes)
    return np.asarray([i for i, count in found if count < n], dtype=np.int64)


def _top_sum(values: np.ndarray, r: int, limits=()) -> float:
    """Sum of the ``r`` largest values, or the largest sum of ``r`` values within ``limits``.

    Each limit is (members, least, most): how many of the values at the
    positions ``members`` are taken.  No position is in two limits.
    """
    total = 0.0
    if limits:
        free = np.ones(values.size, dtype=bool)
        for members, least, most in limits:
            best_first = members[np.argsort(-values[members])]
            total += float(values[best_first[:least]].sum())
            free[best_first[:least]] = False
            free[best_first[most:]] = False
            r -= least
        values = values[free]
    if r <= 0:
        return total
    if r >= values.size:
        return total + float(values.sum())
    return total + float(np.partition(values, values.size - r)[values.size - r:].sum())


def lagrange_bound(w: np.ndarray, m: np.ndarray, r: int, budget: float, lam: float, limits=()) -> float:
    """Upper bound on the weight of ``r`` items within ``budget`` minutes, for any lam >= 0."""
    return _top_sum(w - lam * m, r, limits) + lam * budget


def root_multiplier(w: np.ndarray, m: np.ndarray, r: int, budget: float) -> float:
    """The multiplier that minimizes the Lagrangian bound (it is convex in lam)."""
    if w.size == 0 or r <= 0:
        return 0.0
    a, b = 0.0, float(max(w.max(), EPS) / max(m.min(), EPS))
    for _ in range(40):
        x1, x2 = a + 0.382 * (b - a), a + 0.618 * (b - a)
        if lagrange_bound(w, m, r, budget, x1) <= lagrange_bound(w, m, r, budget, x2):
            b = x2
        else:
            a = x1
    lam = (a + b) / 2
    return lam if lagrange_bound(w, m, r, budget, lam) < lagrange_bound(w, m, r, budget, 0.0) else 0.0


def choose(weights, minutes, ids, groups, classes, n: int, budget: float, lo, hi):
    """Best paper as (status, chosen indices, nodes searched).

    ``lo``/``hi`` give per-class minimum and maximum counts (index = class
    number; the shared class has 0 and a large maximum).  Status is
    ``assembled``, with a paper proven best, or ``infeasible``.  Weights that
    differ only by floating-point noise count as equal.
    """
    weights = np.round(np.asarray(weights, dtype=np.float64), WEIGHT_ROUND)
    minutes = np.asarray(minutes, dtype=np.float64)
    groups = np.asarray(groups, dtype=np.int64)
    classes = np.asarray(classes, dtype=np.int64)
    lo = np.asarray(lo, dtype=np.int64)
    hi = np.asarray(hi, dtype=np.int64)
    if n <= 0:
        return "assembled", [], 0
    if np.any(lo > hi) or lo.sum() > n:
        return "infeasible", [], 0

    keep = prune(weights, minutes, ids, groups, classes, n)
    if keep.size < n:
        return "infeasible", [], 0
    lam = root_multiplier(weights[keep], minutes[keep], n, budget)
    # Search order: reduced cost w - lam * m first, so good papers are met early.
    reduced = weights[keep] - lam * minutes[keep]
    keep = keep[sorted(range(keep.size), key=lambda i: (-reduced[i], -weights[keep[i]], minutes[keep[i]], ids[keep[i]]))]
    w, m, g, c = weights[keep], minutes[keep], groups[keep], classes[keep]
    ids_kept = [ids[i] for i in keep]
    size = len(keep)
    _, g, group_sizes = np.unique(g, return_inverse=True, return_counts=True)
    alone = group_sizes[g] == 1
    # Preference rank by (weight desc, minutes, id): the order dominance is judged by.
    pref = np.empty(size, dtype=np.int64)
    pref[sorted(range(size), key=lambda i: (-w[i], m[i], ids_kept[i]))] = np.arange(size)
    banned = np.zeros(size, dtype=bool)
    used = np.zeros(g.max() + 1, dtype=bool)
    counts = np.zeros(len(lo), dtype=np.int64)
    chosen: list[int] = []
    best = {"key": None, "w": -np.inf, "m": np.inf, "pick": None}
    nodes = [0]

    def leaf(W, M):
        if np.any(counts < lo):
            return
        pick = sorted(ids_kept[i] for i in chosen)
        key = (-round(W, ROUND), round(M, ROUND), pick)
        if best["key"] is None or key < best["key"]:
            best.update(key=key, w=W, m=M, pick=list(chosen))

    def search(start, W, M):
        nodes[0] += 1
        k = len(chosen)
        if k == n:
            leaf(W, M)
            return
        r = n - k
        rem = budget - M
        tail = np.arange(start, size)
        ok = ~banned[tail] & ~used[g[tail]] & (m[tail] <= rem + EPS) & (counts[c[tail]] < hi[c[tail]])
        idx = tail[ok]
        if idx.size < r:
            return
        need = np.maximum(lo - counts, 0)
        if need.sum() > r:
            return
        if need.any():
            avail = np.bincount(c[idx], minlength=len(lo))
            if np.any(avail < need):
                return
        room = hi - counts
        limits = [(np.flatnonzero(c[idx] == k), int(need[k]), int(room[k])) for k in np.flatnonzero((need > 0) | (room < r))]
        cheapest = _top_sum(-m[idx], r, limits) * -1.0
        if cheapest > rem + EPS:
            return
        if best["key"] is not None:
            upper = W + min(_top_sum(w[idx], r, limits), lagrange_bound(w[idx], m[idx], r, rem, lam, limits))
            if upper < best["w"] - EPS:
                return
            if upper <= best["w"] + EPS and M + cheapest > best["m"] + EPS:
                return
        j = int(idx[0])
        chosen.append(j)
        used[g[j]] = True
        counts[c[j]] += 1
        search(j + 1, W + w[j], M + m[j])
        chosen.pop()
        used[g[j]] = False
        counts[c[j]] -= 1
        # Skipping j: a candidate j dominates cannot be in a best paper of this
        # branch, since swapping it for j (whose group is then free) is better.
        later = tail[tail > j]
        dominated = (c[later] == c[j]) & (m[later] >= m[j] - EPS) & (pref[later] > pref[j]) & ~banned[later]
        if not alone[j]:
            dominated &= g[later] == g[j]
        newly = later[dominated]
        banned[newly] = True
        search(j + 1, W, M)
        banned[newly] = False

    limit = sys.getrecursionlimit()
    sys.setrecursionlimit(max(limit, 4 * size + 1000))
    try:
        search(0, 0.0, 0.0)
    finally:
        sys.setrecursionlimit(limit)
    if best["pick"] is None:
        return "infeasible", [], nodes[0]
    return "assembled", [int(keep[i]) for i in best["pick"]], nodes[0]
