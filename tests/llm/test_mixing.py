from __future__ import annotations

import random
from collections import defaultdict

from pytest import approx

from clickmart.llm.mixing import plan_mix


def targets(sizes):
    """Share out by weight and reshare what is over the limit until nothing is."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    full, rest = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = 3 * sizes[s]
            rest -= full[s]


def test_targets_copies_and_repeatability(make_docs):
    rng = random.Random(2)
    rows = [(k, "w " * rng.randrange(0, 80), "en", rng.choice(["a", "a", "a", "a", "B", "é", None, "tiny" if k % 50 == 0 else "a", ""])) for k in range(1500)]
    rows += [(2000, None, None, "empty"), (2001, "", None, None), (7, rows[7][1], None, "a"), (None, "x y", None, "B")]
    sizes = defaultdict(int)
    for _, text, _, source in rows:
        sizes[source] += len((text or "").split())
    expected = targets(sizes)
    plan = plan_mix(make_docs(rows)).collect()
    assert len(plan) == len(rows)
    taken = defaultdict(int)
    for r in plan:
        assert r.source_size == sizes[r.source] and r.target == approx(expected[r.source])
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 2 * 80
    again = plan_mix(make_docs(rows[::-1]).repartition(7)).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, plan))


def test_empty(make_docs):
    assert plan_mix(make_docs([])).collect() == []
    assert [r.copies for r in plan_mix(make_docs([(1, None), (2, "")])).collect()] == [0, 0]
