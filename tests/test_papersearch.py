"""The exact paper search against brute force on small random pools.

Weights and minutes are drawn from small sets so that ties, which drive the
tie-breaking rules, are common.
"""

import itertools
import random

import pytest

from bankwright.functions import papersearch as S

NO_MAX = 1 << 30


def brute_force(w, m, ids, groups, classes, n, budget, lo, hi):
    best = None
    for combo in itertools.combinations(range(len(ids)), n):
        if sum(m[i] for i in combo) > budget + 1e-9:
            continue
        gs = [groups[i] for i in combo]
        if len(set(gs)) < len(gs):
            continue
        counts = [0] * len(lo)
        for i in combo:
            counts[classes[i]] += 1
        if any(counts[k] < lo[k] or counts[k] > hi[k] for k in range(len(lo))):
            continue
        key = (-round(sum(w[i] for i in combo), 9), round(sum(m[i] for i in combo), 9), sorted(ids[i] for i in combo))
        if best is None or key < best:
            best = key
    return best


def random_case(rng):
    size = rng.randint(1, 11)
    n = rng.randint(1, min(size, 5))
    w = [rng.choice([0.25, 0.5, 0.75, 0.9, 1.0, rng.random()]) for _ in range(size)]
    m = [rng.choice([2.0, 2.0, 3.5, 5.0, rng.uniform(1, 8)]) for _ in range(size)]
    ids = [f"p{i:02d}" for i in rng.sample(range(100), size)]
    groups = []
    for i in range(size):
        groups.append(rng.choice([0, 1]) if rng.random() < 0.4 else 100 + i)
    n_topics = rng.randint(0, 2)
    classes = [rng.randint(0, n_topics) for _ in range(size)]
    lo = [0] + [rng.randint(0, 2) for _ in range(n_topics)]
    hi = [NO_MAX] + [rng.choice([1, 2, 3, NO_MAX]) for _ in range(n_topics)]
    budget = rng.choice([4.0, 8.0, 12.0, 100.0])
    return w, m, ids, groups, classes, n, budget, lo, hi


@pytest.mark.parametrize("seed", range(400))
def test_search_matches_brute_force(seed):
    rng = random.Random(seed)
    w, m, ids, groups, classes, n, budget, lo, hi = random_case(rng)
    want = brute_force(w, m, ids, groups, classes, n, budget, lo, hi)
    status, picks, _ = S.choose(w, m, ids, groups, classes, n, budget, lo, hi)
    if want is None:
        assert status == "infeasible"
        return
    assert status == "assembled"
    got = (
        -round(sum(w[i] for i in picks), 9),
        round(sum(m[i] for i in picks), 9),
        sorted(ids[i] for i in picks),
    )
    assert got == want


def test_prune_keeps_an_optimum_with_many_equal_candidates():
    # Thirty identical candidates: the paper takes the smallest ids.
    ids = [f"x{i:02d}" for i in range(30)]
    status, picks, nodes = S.choose([0.5] * 30, [2.0] * 30, ids, list(range(30)), [0] * 30, 4, 100.0, [0], [NO_MAX])
    assert status == "assembled"
    assert sorted(ids[i] for i in picks) == ids[:4]
    assert nodes < 100


def test_infeasible_budget_and_bounds():
    assert S.choose([1, 1], [5, 5], ["a", "b"], [0, 1], [0, 0], 2, 9.0, [0], [NO_MAX])[0] == "infeasible"
    assert S.choose([1, 1], [1, 1], ["a", "b"], [0, 1], [0, 1], 2, 9.0, [0, 2], [NO_MAX, 2])[0] == "infeasible"
    assert S.choose([1, 1], [1, 1], ["a", "b"], [7, 7], [0, 0], 2, 9.0, [0], [NO_MAX])[0] == "infeasible"


def test_topic_minimums_do_not_widen_the_search():
    # Two topics whose problems weigh little must fill half of the paper.
    rng = random.Random(0)
    classes = [i % 3 for i in range(300)]
    w = [round(rng.uniform(0.5, 1) if c == 0 else rng.uniform(0, 0.4), 4) for c in classes]
    m = [float(rng.randint(2, 12)) for _ in classes]
    ids = [f"p{i:03d}" for i in range(300)]
    status, picks, nodes = S.choose(w, m, ids, list(range(300)), classes, 12, 110.0, [0, 3, 3], [NO_MAX] * 3)
    assert status == "assembled" and [classes[i] for i in picks].count(1) == 3
    assert nodes < 100


def test_pruning_time_grows_with_the_pool_not_its_square():
    import time

    size = 20_000
    m = [random.Random(i).uniform(2, 12) for i in range(size)]
    # Heavier problems take longer, so that none is dropped.
    w = [x / 100 for x in m]
    start = time.process_time()
    kept = S.prune(w, m, [f"p{i:05d}" for i in range(size)], list(range(size)), [0] * size, 5)
    assert len(kept) == size and time.process_time() - start < 5


@pytest.mark.parametrize("seed", range(50))
def test_rivals_are_the_groups_with_a_dominator(seed):
    w, m, ids, groups, classes, *_ = random_case(random.Random(seed))
    want = {}
    for i in range(len(ids)):
        better = {
            groups[j] for j in range(len(ids))
            if classes[j] == classes[i] and m[j] <= m[i] and (-w[j], m[j], ids[j]) < (-w[i], m[i], ids[i])
        }
        if groups[i] not in better:
            want[i] = len(better)
    assert dict(S.rivals(w, m, ids, groups, classes)) == want


def test_a_problem_without_a_time_displaces_no_other():
    status, picks, _ = S.choose([1.0, 0.9], [float("nan"), 2.0], ["a", "b"], [0, 1], [0, 0], 1, 10.0, [0], [NO_MAX])
    assert (status, picks) == ("assembled", [1])
