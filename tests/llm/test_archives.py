from __future__ import annotations

import base64
import hashlib

import zstandard

from clickmart.llm.archives import BundleReader, parse_record, read_archives, record_id, write_archives

KIND = "page_id long, url string, html string, path string"


def test_round_trip(spark, scratch_dir):
    rows = [(k, f"http://shop.example/{k}?q=a b\r\né", f"<p>page {k % 40}\r\n\r\né</p>" * (k % 5 + 1), "x") for k in range(300)]
    rows += [(400, None, None, None), (401, "u", "", None), (7, "again", rows[7][2], None), (None, "u", rows[3][2], None), (500, "u", "long " * 200000, None)]
    bundles = write_archives(spark.createDataFrame(rows, KIND), scratch_dir)
    assert bundles.agg({"n_records": "sum"}).first()[0] == len(rows)
    got = sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in read_archives(bundles, scratch_dir).collect()), key=repr)

    first = {}
    for i, _, html, _ in rows:
        if i is not None:
            first[html or ""] = min(first.get(html or "", i), i)
    expected = []
    for i, _, html, _ in rows:
        data, least = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        expected.append((i, len(data), digest, *(("response", None, data) if i == least else ("revisit", least, None))))
    assert got == sorted(((*e[:5], e[5] and bytes(e[5])) if e[5] is not None else e for e in expected), key=repr)


def test_one_record_and_plain_unpacking(spark, scratch_dir):
    rows = [(k, "u", f"body {k} " * 3000, None) for k in range(60)]
    path = write_archives(spark.createDataFrame(rows, KIND).coalesce(1), scratch_dir).first().path
    with open(path, "rb") as file:
        reader = BundleReader(file)
        assert len(reader.sizes) > 3
        _, block, _ = parse_record(reader.record(record_id(rows[41][0])))
        assert block.endswith(rows[41][2].encode())
        file.seek(0)
        plain = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert plain.count(b"WARC/1.1\r\n") == 60


def test_empty(spark, scratch_dir):
    bundles = write_archives(spark.createDataFrame([], KIND), scratch_dir)
    assert read_archives(bundles, scratch_dir).collect() == []
