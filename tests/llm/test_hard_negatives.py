"""Mined negatives equal a plain search over all pairs, on clustered and on odd vectors."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from clickmart.llm.hard_negatives import LEAF_POINTS, cover_tree, mine_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, window string"


def plain(rows, anchors, positives=5, negatives=5, least=80, most=100):
    usable = [(i, [math.floor(256 * x) for x in v], lab) for i, v, lab in rows
              if None not in (i, v, lab) and all(x is not None and math.isfinite(x) for x in v)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, v, lab in usable:
        if i not in anchors:
            continue
        scored = sorted((-dot(v, w), j, m) for j, w, m in usable if j != i)
        for p, j, _ in [s for s in scored if s[2] == lab][:positives]:
            inside = [s for s in scored if s[2] != lab and least * -p <= 100 * -s[0] <= most * -p]
            out += [(i, j, k + 1, s[1], -p, -s[0]) for k, s in enumerate(inside[:negatives])]
    return sorted(out)


def mined(spark, rows, anchors, **options):
    table = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)
    return sorted(map(tuple, mine_negatives(table, F.col("vec_id").isin(*anchors), **options).collect()))


def test_equals_a_search_over_all_pairs(spark):
    draw = random.Random(5)
    centres = [[draw.uniform(-0.4, 0.4) for _ in range(6)] for _ in range(8)]
    rows = []
    for i in range(900):
        c = draw.choice(centres)
        rows.append((i, [float(np.float32(x + draw.gauss(0, 0.03))) for x in c], draw.randrange(3)))
    anchors = set(range(0, 900, 60))
    assert mined(spark, rows, anchors) == plain(rows, anchors)
    narrow = dict(positives=2, negatives=9)
    assert mined(spark, rows, anchors, **narrow) == plain(rows, anchors, **narrow)


def test_odd_rows(spark):
    same = [0.5, 0.5]
    rows = [(i, same, i % 2) for i in range(200)]  # one vector many times: ties by id
    rows += [(200, None, 1), (201, same, None), (202, [0.5, None], 1), (203, [math.nan, 0.5], 1), (204, [math.inf, 0.5], 1)]
    rows += [(205, [-0.5, -0.5], 0), (206, [0.0, 0.0], 1), (None, same, 1)]
    anchors = {0, 1, 200, 205, 206}
    assert mined(spark, rows, anchors) == plain(rows, anchors)


def test_without_rows_or_partners(spark):
    assert mined(spark, [], {1}) == []
    assert mined(spark, [(1, [0.5], 0), (2, [0.5], 1)], {1}) == []
    assert mined(spark, [(1, [], 0), (2, [], 0), (3, [], 1)], {1}) == [(1, 2, 1, 3, 0, 0)]


def test_nodes_cover_their_points():
    random_points = np.random.default_rng(3).normal(size=(20, 5))
    points = np.repeat(random_points, 100, axis=0) + np.random.default_rng(4).normal(size=(2000, 5)) * 0.01
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    order, nodes = cover_tree(unit)
    assert sorted(order) == list(range(2000)) and len(nodes) > 20
    for start, end, child, children, radius in nodes:
        inside = unit[order[start:end]]
        assert np.arccos(np.clip(inside @ inside[0], -1, 1)).max() <= radius + 1e-6
        below = nodes[child : child + children]
        assert not children or (below["start"][0], below["end"][-1]) == (start, end)
        assert all(b["radius"] <= radius / 2 + 1e-6 for b in below)
    assert sum(n["end"] - n["start"] for n in nodes if not n["children"]) == 2000
    assert max(n["end"] - n["start"] for n in nodes if not n["children"]) >= LEAF_POINTS / 2
