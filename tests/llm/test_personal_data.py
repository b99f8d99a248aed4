from __future__ import annotations

import random
import re

from clickmart.llm.personal_data import KINDS, find_personal_data, reliabilities

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def strict(text):
    spans = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = [True, all(int(x) <= 255 for x in m[0].split(".")) if kind == 1 else 0, 12 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15]
            if good[kind]:
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def test_strict_spans_equal_plain_patterns(make_docs):
    # All values are made up for the test.
    rng = random.Random(4)
    pieces = ["a.b@mail1.example.com", "x@y", "@", "é", "a@b.c@d.e", "a@b.c%x@d.e", "1.2.3.4.5.6.7.8", "999.1.2.3", "0010.1.2.3", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "4111111111111111 7", "+1 (879) 555-0078", "+12", "+1 2 (3", " ", " ", "\n", "7", "-", ".", "word", "+49 30 1234567 ", "😀"]
    rows = [(k, "".join(rng.choice(pieces) for _ in range(rng.randrange(0, 30)))) for k in range(400)]
    rows += [(500, None), (501, ""), (502, "a" * 2000), (503, "1" * 2000), (504, "1 " * 2000), (1, rows[1][1]), (None, "a@b.cd")]
    got = find_personal_data(make_docs(rows)).collect()
    found = sorted(((r.doc_id, [(s.start, s.kind, s.end) for s in r.spans if s.strict]) for r in got), key=repr)
    assert found == sorted(((i, strict(t)) for i, t in rows), key=repr)


def test_long_runs_take_no_square_time(make_docs):
    rows = [(1, "a" * 500000), (2, "1" * 500000), (3, "1 " * 250000), (4, "+1" * 250000)]
    assert all(r.spans == [] for r in find_personal_data(make_docs(rows)).collect())


def test_very_long_domains(make_docs):
    # Made-up addresses with very many labels.
    plain, masked = "x@a" + ".b" * 200_000, "x [at] a" + " [dot] b" * 50_000
    (row,) = find_personal_data(make_docs([(1, f"{plain} {masked}")])).collect()
    assert (0, len(plain)) in [(s.start, s.end) for s in row.spans if s.strict]


def test_classifier_adds_likely_spans(make_docs):
    # Made-up contact lines.
    rows = [(k, "please call +1 (212) 555-01%02d or mail a%d@example.com" % (k, k)) for k in range(60)]
    rows += [(100, "please call (212) 555-0199 today"), (101, "serial no 012 555-0199")]
    spans = {r.doc_id: [(KINDS[s.kind], s.strict) for s in r.spans] for r in find_personal_data(make_docs(rows)).collect()}
    assert spans[100] == [("phone", False)] and spans[101] == []
    assert find_personal_data(make_docs([])).collect() == []


def test_reliabilities_follow_the_majority():
    real = reliabilities([((0, 1, 1, 1), 80), ((0, 1, 1, -1), 15), ((0, 0, -1, -1), 70), ((0, 0, -1, 1), 20)])
    assert real[0, 1, 1, -1] > 0.5 > real[0, 0, -1, -1]
