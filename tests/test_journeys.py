"""Journeys of very large sessions and users, which no single task may hold."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations, groupby

import pytest

from clickmart.operators.journeys import build_orders, products_viewed_together, user_name_history
from clickmart.operators.visits import find_lost_sessions, restore_sessions
from clickmart.sources.feed import RAW_SCHEMA

START = dt.datetime(2026, 3, 1)


@pytest.fixture
def log(spark):
    """A raw table from made-up ``(user, name, url, session, type, seconds)`` rows."""

    def make(rows):
        full = [(k + 1, u, n, None, None, None, None, None, url, s, e, None if t is None else START + dt.timedelta(seconds=t))
                for k, (u, n, url, s, e, t) in enumerate(rows)]
        return spark.createDataFrame(full, RAW_SCHEMA)

    return make


def test_names_of_one_user_over_many_pieces(spark, log):
    draw = random.Random(3)
    rows = [(1, draw.choice(["a", "A", "a ", "", None]), None, None, None, draw.choice([None, *range(900)])) for _ in range(3000)]
    rows += [(2, "b", None, None, None, 5), (None, "c", None, None, None, 5)]
    named = sorted((t, k, n) for k, (u, n, _, _, _, t) in enumerate(rows) if u == 1 and n is not None and t is not None)
    runs = [next(run) for _, run in groupby(named, key=lambda r: r[2])]
    time = lambda t: START + dt.timedelta(seconds=t)
    want = [(1, v + 1, r[2], time(r[0]), time(runs[v + 1][0]) if v + 1 < len(runs) else None) for v, r in enumerate(runs)]
    got = sorted(map(tuple, user_name_history(log(rows)).collect()))
    assert got == [*want, (2, 1, "b", time(5), None)]


def test_repeated_load_leaves_names_as_they_are(spark, log):
    rows = [(1, name, None, None, None, k) for k, name in enumerate("aabbbaacc")]
    assert sorted(user_name_history(log(rows + rows)).collect()) == sorted(user_name_history(log(rows)).collect())


def test_a_session_that_views_every_product(spark, log):
    url = "shop.example/product/{}".format
    views = [("all", p) for p in range(60)] * 2 + [("few", 3), ("few", 50), ("one", 3)]
    rows = [(1, "a", url(p), s, "click", k) for k, (s, p) in enumerate(views)]
    rows += [(1, "a", url(7), "one", "purchase", 1), (1, "a", url("8x"), "one", "click", 1), (1, "a", url(9), None, "click", 1)]
    want = Counter(pair for s in {s for s, _ in views} for pair in combinations(sorted({p for t, p in views if t == s}), 2))
    for block in (7, 1000):
        got = products_viewed_together(log(rows), block=block).collect()
        assert {(r.product_a, r.product_b): r.sessions for r in got} == want and len(got) == len(want)
        assert {(r.product_a, r.product_b): r.lift for r in got}[3, 50] == 2 * 3 / (3 * 2)


def test_orders_take_the_next_event_as_their_outcome(spark, log):
    url = "shop.example/product/12"
    kinds = ["purchase", "success", "purchase", "click", "fail", "purchase", "purchase", "cancel", "purchase"]
    orders = build_orders(log([(1, "a", url, "s", kind, k) for k, kind in enumerate(kinds)])).orderBy("order_seq").collect()
    assert [(r.order_seq, r.outcome) for r in orders] == [(1, "success"), (3, None), (6, None), (7, "cancel"), (9, None)]
    assert {r.product for r in orders} == {12} and orders[0].outcome_at == START + dt.timedelta(seconds=1)


def test_lost_sessions_within_and_beyond_the_longest_pause(spark, log):
    rows = [(1, "a", None, "near", None, 300), (1, "a", None, "far", None, 901), (2, "a", None, "other", None, 600)]
    rows += [(1, "a", None, None, None, t) for t in (600, 599, 601, 0, 1202, None)]
    found = find_lost_sessions(log(rows)).orderBy("seq").collect()
    assert [(r.candidates, r.session) for r in found] == [(1, "near"), (1, "near"), (1, "far"), (1, "near"), (0, None), (0, None)]
    restored = restore_sessions(log(rows), spark.createDataFrame(found)).orderBy("seq").collect()
    assert [r.session for r in restored] == ["near", "far", "other", "near", "near", "far", "near", None, None]
