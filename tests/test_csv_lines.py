"""Records found by many tasks equal those of a plain parser that reads each file alone."""

from __future__ import annotations

import os
import random
import re

from clickmart.sources.csv_lines import csv_lines, line_records
from clickmart.sources.tables import ensure_checkpoint_dir

FIELD = r'(?:"[^"]*(?:""[^"]*)*(?:"[^,\n]*|\Z)|(?!")[^,\n]*)'
RECORD = re.compile(rf"{FIELD}(?:,{FIELD})*(?:\n|\Z)")


def plain(content):
    records = [m[0] for m in RECORD.finditer(content) if m[0]]
    return [re.sub(r"\r?\n\Z", "", r) for r in records]


def test_equals_a_plain_parser_at_any_split(spark, scratch_dir):
    # Made-up files, odd on purpose: stray and unclosed quotes, both line ends, breaks anywhere.
    draw = random.Random(2)
    pieces = ["a", "b,", ",", '"', '""', '"x"', '"two\nlines"', '"cr\r\nlf"', "\n", "\r\n", "\n", "long text " * 5, "é", "\r"]
    want = {}
    for k in range(60):
        content = "".join(draw.choices(pieces, k=draw.choice([0, 1, 5, 60, 300])))
        name = f"file {k}.csv"
        with open(os.path.join(scratch_dir, name), "w", newline="") as out:
            out.write(content)
        want |= {(name, n + 1): line for n, line in enumerate(plain(content))}
    ensure_checkpoint_dir(spark)
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.files.minPartitionNum")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for size in ("128m", "97", "20"):
            for key, value in zip(keys, (size, "1", "1")):
                spark.conf.set(key, value)
            lines = csv_lines(spark.read, scratch_dir)
            got = {(os.path.basename(r.file_name), r.line_no): r.line for r in line_records(lines).collect()}
            assert {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v} == {} and len(got) == len(want), size
            assert size == "128m" or lines.select("file_name", "chunk").distinct().count() > 100
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
