from __future__ import annotations

import random
import re

import pytest

from clickmart.llm.near_copies import group_near_copies

UPPER = {k: k + 32 for k in range(65, 91)}


def shingles(text, width):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(UPPER))
    return {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()


def brute_force(rows, width, percent):
    sets = [shingles(t, width) for _, t in rows]
    root = list(range(len(rows)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    ids = {}
    for k, (i, _) in enumerate(rows):
        ids.setdefault(find(k), []).append(i)
    least = {k: min((i for i in v if i is not None), default=None) for k, v in ids.items()}
    return sorted(((i, len(sets[k]), least[find(k)]) for k, (i, _) in enumerate(rows)), key=repr)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_equals_brute_force_on_chains_of_edits(make_docs, width, percent):
    rng = random.Random(width)
    word = lambda: rng.choice(["the", "Of", "a", "é", "r%d" % rng.randrange(400)])
    line = " ".join(word() for _ in range(12))
    texts = []
    for _ in range(25):
        text = [word() for _ in range(rng.choice([2, 5, 9, 40, 90, 150]))] + line.split() * rng.randrange(2)
        for _ in range(rng.randrange(1, 9)):  # each copy changes the one before
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randrange(0, 3)):
                text[rng.randrange(len(text))] = word()
    rng.shuffle(texts)
    rows = [*enumerate(texts), (900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, line), (906, line + " x")]
    rows += [(5, texts[5]), (None, texts[6]), (None, "alone in the world here"), (3, texts[9]), (907, "w " * 20000)]
    got = group_near_copies(make_docs(rows), width, percent).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=repr) == brute_force(rows, width, percent)


def test_empty(make_docs):
    assert group_near_copies(make_docs([])).collect() == []
    assert [tuple(r) for r in group_near_copies(make_docs([(1, None)])).collect()] == [(1, 0, 1)]
