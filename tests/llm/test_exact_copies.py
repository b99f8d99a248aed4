from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickmart.llm.exact_copies import find_copies

ROWS = [(k, "text %d" % (k % 37)) for k in range(300)]
ROWS += [(k, "common text") for k in range(1000, 2500)]  # one text with most of the rows
ROWS += [(3000, None), (3001, ""), (3002, " "), (5, "text 5"), (None, "text 1"), (None, "lonely"), (None, "lonely"), (4000, "Ä" * 100000), (4001, "Ä" * 100000)]


@pytest.mark.parametrize("largest", [False, True])
def test_equals_brute_force(make_docs, largest):
    groups = defaultdict(list)
    for i, t in ROWS:
        groups[t or ""].append(i)
    keep = {t: (max if largest else min)((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = sorted((str(i), str(keep[t or ""]), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in ROWS)
    rows = find_copies(make_docs(ROWS), keep_largest=largest).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in rows) == expected
    stays = [r for r in rows if r.kept]
    assert len(stays) == len(groups) and all(r.doc_id == r.keep_id for r in stays)


def test_normalised_and_empty(make_docs):
    rows = find_copies(make_docs([(1, "A b"), (2, "a  b")]), lambda t: F.regexp_replace(F.lower(t), r"\s+", " ")).collect()
    assert {(r.doc_id, r.keep_id, r.kept) for r in rows} == {(1, 1, True), (2, 1, False)}
    assert find_copies(make_docs([])).collect() == []
