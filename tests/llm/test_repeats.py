from __future__ import annotations

import random
import re

from clickmart.llm.repeats import remove_repeats


def brute_force(rows, n):
    first = {}
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    for i, words in texts:
        for k in range(len(words) - n + 1):
            key = tuple(words[k : k + n])
            rank = (i is None, i or 0)
            first[key] = min(first.get(key, rank), rank)
    result = []
    for i, words in texts:
        gone = set()
        for k in range(len(words) - n + 1):
            if first[tuple(words[k : k + n])] < (i is None, i or 0):
                gone |= set(range(k, k + n))
        result.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(result, key=repr)


def found(df):
    return sorted(((r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.kept_text) for r in df.collect()), key=repr)


def test_equals_brute_force_on_odd_rows(make_docs):
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "é", "Ünder", "xy", "a", "b", "c", "rare%d" % rng.randrange(60)])
    passages = [" ".join(word() for _ in range(rng.randrange(3, 30))) for _ in range(12)]
    rows = [(k, rng.choice([" ", "\n", "\t "]).join(rng.choice([word(), word(), *passages]) for _ in range(rng.randrange(0, 25)))) for k in range(150)]
    rows += [(200, None), (201, ""), (202, "  \n "), (3, rows[3][1]), (3, rows[9][1]), (None, rows[5][1]), (None, rows[5][1]), (-7, rows[7][1]), (300, "w " * 5000)]
    for n in (13, 5):
        assert found(remove_repeats(make_docs(rows), min_words=n)) == brute_force(rows, n)


def test_blocks_without_a_passage(make_docs):
    rows = [(k, "a few words") for k in range(12)] + [(12, None)]
    assert found(remove_repeats(make_docs(rows).repartition(13, "doc_id"))) == brute_force(rows, 13)
    assert found(remove_repeats(make_docs(rows[:1]))) == brute_force(rows[:1], 13)


def test_empty_table(make_docs):
    assert remove_repeats(make_docs([])).collect() == []
