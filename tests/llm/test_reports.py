"""Each report over whole tables equals a plain version of its definition."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import defaultdict

import pytest

from clickmart.llm import archives, decontaminate, exact_copies, licenses, near_copies, personal_data, repeats, token_counts

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tokens(text: str | None) -> list[str]:
    """What stands between white space."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    """Lower-case words without signs."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def windows(words: list[str], size: int) -> list[tuple]:
    return [tuple(words[k : k + size]) for k in range(len(words) - size + 1)]


def by_key(df, *columns) -> dict:
    rows = df.select(*columns).collect()
    found = {r[0]: tuple(r)[1:] for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def test_removal_report(spark, folder, texts):
    first: dict = {}
    for i in sorted(texts):
        for w in windows(tokens(texts[i]), 13):
            first.setdefault(w, i)
    expected = {}
    for i, text in texts.items():
        words = tokens(text)
        gone = {k + j for k, w in enumerate(windows(words, 13)) if first[w] < i for j in range(13)}
        expected[i] = (len(words), len(gone), sha256(" ".join(w for k, w in enumerate(words) if k not in gone)))
    assert by_key(repeats.removal_report(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == expected


def test_license_report(spark, folder, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    expected = {}
    for i, text in texts.items():
        words = plain_words(text)
        places = [(k, label) for p, label in phrases.items() for k, w in enumerate(windows(words, len(p.split()))) if w == tuple(p.split())]
        starts = [k for k, _ in places]
        expected[i] = (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    found = by_key(licenses.license_report(spark, folder), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert found == expected


def test_archive_report(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "html").collect()}
    first: dict = {}
    for i in sorted(pages):
        first.setdefault(pages[i], i)
    expected = {
        i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode(), *(("response", None) if first[p] == i else ("revisit", first[p])))
        for i, p in pages.items()
    }
    found = archives.archive_report(spark, folder)
    assert by_key(found, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to") == expected


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def test_personal_data_report(spark, folder, texts):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    expected = {}
    for i, text in texts.items():
        spans = [
            (m.start(), n, f"{kind}:{m.start()}:{m.end()}")
            for n, (kind, (pattern, valid)) in enumerate(kinds.items())
            for m in re.finditer(pattern, text or "")
            if valid(m.group())
        ]
        counts = [sum(n == k for _, n, _ in spans) for k in range(4)]
        expected[i] = (*counts, sha256(",".join(s for _, _, s in sorted(spans))))
    found = personal_data.personal_data_report(spark, folder)
    assert by_key(found, "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected


def test_near_copies_report(spark, folder, texts):
    sets = {}
    for i, text in texts.items():
        words = tokens((text or "").translate(LOWER))
        sets[i] = set(windows(words, 4)) or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    holders = defaultdict(list)
    for i in sorted(sets):
        shared: dict = defaultdict(int)
        for s in sets[i]:
            for j in holders[s]:
                shared[j] += 1
            holders[s].append(i)
        for j, n in shared.items():
            if 100 * n >= 85 * (len(sets[i]) + len(sets[j]) - n):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()} if low != high else group
    expected = {i: (len(s), group[i]) for i, s in sets.items()}
    assert by_key(near_copies.near_copies_report(spark, folder), "doc_id", "n_shingles", "component_id") == expected


def test_copies_report(spark, folder, texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[text or ""].append(i)
    expected = {i: (max(ids), len(ids), i == max(ids), sha256(text)) for text, ids in groups.items() for i in ids}
    found = exact_copies.copies_report(spark, folder)
    assert by_key(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def test_token_report(spark, folder, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    expected = {i: (len((texts[i] or "").encode()), n, n > 1024) for i, n in counts.items()}
    assert by_key(token_counts.token_report(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit") == expected


def test_contamination_report(spark, folder, texts):
    items = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect():
        words = plain_words(r.text)
        for w in windows(words, 10) or ([tuple(words)] if words else []):
            items[w].add(str(r.item_id))
    expected = {}
    for i, text in texts.items():
        words = plain_words(text)
        hits = [(k, w) for size in {len(w) for w in items} for k, w in enumerate(windows(words, size)) if w in items]
        hit = {k + j for k, w in hits for j in range(len(w))}
        ids = sorted({item for _, w in hits for item in items[w]})
        expected[i] = (len(words), len(hit), len(ids), sha256(",".join(ids)), bool(hit))
    found = decontaminate.contamination_report(spark, folder)
    assert by_key(found, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
