from __future__ import annotations

import random
import re

from clickmart.llm.decontaminate import find_contamination

UPPER = {k: k + 32 for k in range(65, 91)}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def brute_force(docs, items, width):
    result = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for item, item_text in items:
            v = words(item_text)
            for k in range(max(1, len(v) - width + 1) if v else 0):
                window = v[k : k + width]
                for s in range(len(w) - len(window) + 1):
                    if w[s : s + len(window)] == window:
                        hit |= set(range(s, s + len(window)))
                        found.add(str(item))
        result.append((i, len(w), len(hit), sorted(found)))
    return sorted(result, key=repr)


def test_equals_brute_force_on_odd_rows(spark, make_docs):
    rng = random.Random(3)
    word = lambda: rng.choice(["The", "of", "É", "é", "x1", "a", "b", "Rare%d" % rng.randrange(40)])
    items = [(k, " ".join(word() for _ in range(rng.randrange(2, 30)))) for k in range(20)]
    items += [(90, None), (91, "..."), (7, items[3][1]), (92, "a a a a a a a a a a a a")]
    piece = lambda: rng.choice([word(), word(), word(), rng.choice(items)[1] or "", "a a a a a a a"])
    docs = [(k, rng.choice([" ", ", ", "\n--"]).join(piece() for _ in range(rng.randrange(0, 30)))) for k in range(60)]
    docs += [(100, None), (101, ""), (102, "?!"), (5, docs[5][1]), (5, docs[5][1]), (5, docs[6][1]), (None, docs[7][1]), (103, "a " * 3000)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for width in (10, 4):
        got = find_contamination(make_docs(docs), bench, width)
        rows = sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got.collect()), key=repr)
        assert rows == brute_force(docs, items, width)


def test_empty_tables(spark, make_docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(make_docs([]), none).collect() == []
    assert [r.n_hit for r in find_contamination(make_docs([(1, "a b")]), none).collect()] == [0]
