from __future__ import annotations

import random
import re

from clickmart.llm.licenses import PHRASES, find_licenses

UPPER = {k: k + 32 for k in range(65, 91)}


def exact(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    places = [(k, label) for label, p in PHRASES for k in range(len(words)) if words[k : k + len(p.split())] == p.split()]
    return len(words), sorted(places)


def test_exact_phrases_and_changed_notices(make_docs):
    rng = random.Random(1)
    pieces = ["under the MIT License", "Apache License, Version 2.0", "CC BY-NC 4.0", "under", "the", "MIT", "license", "cc", "by", "nc", "é", "2"]
    rows = [(k, " ".join(rng.choice(pieces) for _ in range(rng.randrange(0, 60)))) for k in range(80)]
    rows += [(100, None), (101, ""), (102, "cc by nc"), (3, rows[3][1]), (3, rows[4][1]), (None, "Under the MIT license")]
    got = find_licenses(make_docs(rows)).collect()
    found = sorted(((r.doc_id, r.n_words, [(p.start, p.label) for p in r.places if p.exact]) for r in got), key=repr)
    assert found == sorted(((i, *exact(t)) for i, t in rows), key=repr)

    notices = [
        (1, "This work is licenced under the GNU General Public License, version 3."),  # one word differs
        (2, "x licensed under the GNU general licence version 3"),  # no key phrase
    ]
    labels = {r.doc_id: [p.label for p in r.places] for r in find_licenses(make_docs(notices)).collect()}
    assert labels == {1: ["gpl-3"], 2: []}
    assert find_licenses(make_docs([])).collect() == []


def test_labels_do_not_depend_on_the_corpus(make_docs):
    title = "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that it is free"
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    second = "2. Redistributions must reproduce the notice in the documentation and/or other materials provided with the distribution."
    third = "3. Neither the name of X Inc nor the names of its contributors may be used to endorse or promote products derived from this software without permission."
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\""
    texts = {
        title: {"gpl-2"},
        f"some prose {title} more prose": {"gpl-2"},
        f"Copyright X. {isc}": {"isc"},
        f"{bsd} 1. Keep it. {second} {end}": {"bsd", "bsd-2"},
        f"{bsd} 1. Keep it. {second} {third} {end}": {"bsd", "bsd-3"},
        "This program is under the GNU Affero General Public License": {"agpl-3"},
        "the public may use the software for a fee": set(),
    }
    for copies in (1, 40):  # in the second corpus the words of the notices are common
        rows = [(k, text) for k, text in enumerate(texts) for _ in range(copies)]
        found = find_licenses(make_docs(rows)).collect()
        assert len(found) == len(rows) and all({p.label for p in r.places} == list(texts.values())[r.doc_id] for r in found)


def test_notices_cut_by_the_ends_of_a_text(make_docs):
    whole = "licensed under the GNU General Public License version 2"
    rows = [
        (1, "GNU General Public License Version 2, June 1991"),
        (2, "a GNU General Public License version 3"),
        (3, "Redistribution and use in source and binary forms, with or without"),
        (4, "General Public License version 2"),  # half a key phrase
        (5, f"{whole} {whole}"),
        *[(k, "it is licensed under the terms, with or without modification are permitted") for k in range(10, 30)],
    ]
    got = {r.doc_id: [(p.start, p.label) for p in r.places] for r in find_licenses(make_docs(rows)).collect()}
    assert {k: v for k, v in got.items() if v} == {1: [(0, "gpl-2")], 2: [(0, "gpl-3")], 3: [(0, "bsd")], 5: [(0, "gpl-2"), (9, "gpl-2")]}
