"""Operators without a SQL statement: header rules, identity groups,
estimates, key numbering, and the shape of the physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickmart.functions.user_agent import parse_headers
from clickmart.operators import approx, identity, reports
from clickmart.operators.keys import dense_number, number_rows
from clickmart.operators.staging import build_sessions
from clickmart.sources import tables as T

# Made-up headers of the common families, with the labels they must get.
HEADERS = [
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 Safari/537.36",
     "desktop", "Windows", "Chrome", "PC / Windows 10 / Chrome 120.0.0"),
    ("Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/119.0.0.0 Safari/537.36 Edg/119.0.2151.97",
     "desktop", "Windows", "Edge", "PC / Windows 10 / Edge 119.0.2151"),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 16_1 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/16.1 Mobile/15E148 Safari/604.1",
     "mobile", "iOS", "Mobile Safari", "iPhone / iOS 16.1 / Mobile Safari 16.1"),
    ("Mozilla/5.0 (iPad; CPU OS 17_1 like Mac OS X) AppleWebKit/605.1.15 (KHTML, like Gecko) CriOS/119.0.6045.169 Mobile/15E148 Safari/604.1",
     "tablet", "iOS", "Chrome Mobile iOS", "iPad / iOS 17.1 / Chrome Mobile iOS 119.0.6045"),
    ("Mozilla/5.0 (Linux; Android 14; Pixel 8) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/120.0.0.0 Mobile Safari/537.36",
     "mobile", "Android", "Chrome Mobile", "Pixel 8 / Android 14 / Chrome Mobile 120.0.0"),
    ("Mozilla/5.0 (Linux; Android 13; SM-X700) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/118.0.0.0 Safari/537.36",
     "tablet", "Android", "Chrome", "Samsung SM-X700 / Android 13 / Chrome 118.0.0"),
    ("Mozilla/5.0 (Linux; Android 13; SM-S918B) AppleWebKit/537.36 (KHTML, like Gecko) SamsungBrowser/23.0 Chrome/115.0.0.0 Mobile Safari/537.36",
     "mobile", "Android", "Samsung Internet", "Samsung SM-S918B / Android 13 / Samsung Internet 23.0"),
    ("Mozilla/5.0 (Android 14; Mobile; rv:121.0) Gecko/121.0 Firefox/121.0",
     "mobile", "Android", "Firefox Mobile", "Generic Smartphone / Android 14 / Firefox Mobile 121.0"),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_15_7) AppleWebKit/605.1.15 (KHTML, like Gecko) Version/17.1 Safari/605.1.15",
     "desktop", "Mac OS X", "Safari", "Mac / Mac OS X 10.15.7 / Safari 17.1"),
    ("Mozilla/5.0 (X11; Linux x86_64; rv:120.0) Gecko/20100101 Firefox/120.0",
     "desktop", "Linux", "Firefox", "PC / Linux / Firefox 120.0"),
    ("Mozilla/5.0 (compatible; MSIE 10.0; Windows NT 6.1; Trident/6.0)",
     "desktop", "Windows", "IE", "PC / Windows 7 / IE 10.0"),
    ("Opera/9.80 (Windows NT 6.1; en-US) Presto/2.12.388 Version/12.16",
     "desktop", "Windows", "Opera", "PC / Windows 7 / Opera 12.16"),
    ("ExampleCrawler/1.0 (+https://crawler.example/about)", "desktop", "Other", "Other", "Spider / Other / Other"),
    ("unknown", "desktop", "Other", "Other", "Other / Other / Other"),
    ("", "desktop", "Other", "Other", "Other / Other / Other"),
    (None, "desktop", "Other", "Other", "Other / Other / Other"),
]


def test_header_rules_made_up(spark):
    headers = spark.createDataFrame([(h[0],) for h in HEADERS], "user_agent string")
    got = {r.user_agent: (r.device, r.os, r.browser, r.summary) for r in parse_headers(headers).collect()}
    for header, *want in HEADERS:
        assert got[header] == tuple(want), header


def test_header_rules_agree_with_loaded_labels(spark, data_root):
    """Each user's header, parsed, gives the labels the loaded events carry."""
    data_dir = os.path.join(data_root, "sf0.01")
    users = T.read_input(spark, data_dir, "shop_users").select("user_id", F.col("user_agent").alias("header"))
    parsed = parse_headers(users.select("header").distinct(), "header")
    log = T.read_input(spark, data_dir, "event_log").where("os IS NOT NULL AND browser IS NOT NULL")
    joined = log.join(users, "user_id").join(
        parsed.select("header", F.col("device").alias("d"), F.col("os").alias("o"),
                      F.col("browser").alias("b"), "summary"), "header")
    disagree = joined.where("NOT (d = device AND o = os AND b = browser AND summary = user_agent)").count()
    assert joined.count() > 0 and disagree == 0


def _components(edges):
    """Brute-force connected groups: union-find over (user, session) pairs."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_user = {}
    for user, session in edges:
        find(user)
        if session in first_user:
            a, b = find(user), find(first_user[session])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_user[session] = user
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    return {u: (min(m), len(m)) for m in groups.values() for u in m}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_groups_match_union_find(spark, data_root, folder):
    events = T.read_input(spark, os.path.join(data_root, folder), "event_log")
    got = {r.user_id: (r.group_id, r.group_size) for r in identity.user_identity_groups(events).collect()}
    rows = events.where("user_id IS NOT NULL").select("user_id", "session").distinct().collect()
    want = _components([(r.user_id, r.session) for r in rows if r.session is not None])
    for r in rows:
        want.setdefault(r.user_id, (r.user_id, 1))
    assert got == want


def test_identity_groups_chain(spark):
    # Made-up chain: 5-s1-3, 3-s2-9, 9-s3-1 forms one group; 7 is alone.
    rows = [(5, "s1"), (3, "s1"), (3, "s2"), (9, "s2"), (9, "s3"), (1, "s3"), (7, "s4"), (7, None)]
    events = spark.createDataFrame(rows, "user_id long, session string")
    got = {r.user_id: (r.group_id, r.group_size) for r in identity.user_identity_groups(events).collect()}
    assert got == {5: (1, 4), 3: (1, 4), 9: (1, 4), 1: (1, 4), 7: (7, 1)}


def test_identity_groups_long_chain_settles_quickly(spark):
    # Made-up chain of 300 users, each linked to the next by a shared session,
    # with ids running against the chain so the smallest id starts at one end.
    n = 300
    rows = [(n - k, f"s{k}") for k in range(n)] + [(n - k - 1, f"s{k}") for k in range(n - 1)]
    edges = spark.createDataFrame(rows, "user_id long, session string")
    got = {r.user_id: r.group_id for r in identity.connected_groups(edges).collect()}
    assert got == {u: 1 for u in range(1, n + 1)}


def test_estimates_within_tolerance(spark, data_root):
    events = T.read_input(spark, os.path.join(data_root, "sf0.1"), "event_log")
    est = {r.day: r for r in approx.approx_daily_unique_users(events).collect()}
    exact = {r.day: r for r in reports.daily_active_users(events).collect()}
    assert est.keys() == exact.keys()
    for day, e in exact.items():
        assert est[day].events == e.events
        assert abs(est[day].users - e.users) <= 0.02 * e.users
        assert abs(est[day].sessions - e.sessions) <= 0.02 * e.sessions


def test_quantiles_within_rank_tolerance(spark, data_root):
    events = T.read_input(spark, os.path.join(data_root, "sf0.01"), "event_log")
    result = approx.approx_session_duration_quantiles(events).collect()
    spans = approx.session_spans(events, "session").where("span_micros IS NOT NULL").select(
        "device", "browser", (F.col("span_micros") / 1e6).alias("s")).collect()
    by_env = {}
    for r in spans:
        by_env.setdefault((r.device, r.browser), []).append(r.s)
    for r in result:
        values = sorted(by_env[(r.device, r.browser)])
        n = len(values)
        assert r.spans == n
        for q, v in [(0.5, r.p50_sec), (0.9, r.p90_sec)]:
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_top_products_come_from_one_summary(spark, data_root):
    events = spark.read.parquet(os.path.join(data_root, "sf0.001", "event_log.parquet"))
    plan = approx.approx_top_products(events)._jdf.queryExecution().executedPlan().toString()
    # Only summaries are exchanged, never a row for each product.
    assert "approx_top_k" in plan and "hashpartitioning" not in plan and "Window" not in plan


def test_top_products_cover_every_heavy_product(spark, data_root):
    events = T.read_input(spark, os.path.join(data_root, "odd"), "event_log")
    got = {r.product: r.clicks for r in approx.approx_top_products(events).collect()}
    clicks = reports.product_click_purchase(events).collect()
    total = sum(r.clicks for r in clicks)
    for r in clicks:
        if r.clicks >= 0.01 * total:
            assert abs(got[r.product] - r.clicks) <= 0.001 * total


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_number_rows_is_dense(spark, partitions):
    df = spark.range(0, 1000, numPartitions=partitions)
    numbered = number_rows(df, start=11)
    stats = numbered.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq"), F.count(F.lit(1))).first()
    assert tuple(stats) == (11, 1010, 1000, 1000)


def test_dense_keys_do_not_depend_on_partitioning(spark, data_root):
    raw = T.read_input(spark, os.path.join(data_root, "odd"), "event_log")
    results = [sorted(build_sessions(raw, num_partitions=n).collect()) for n in (1, 5, 16)]
    assert results[0] == results[1] == results[2]
    expected = raw.select("session").distinct().withColumn(
        "session_id", F.row_number().over(Window.orderBy(F.asc_nulls_last("session"))).cast("long"))
    assert results[0] == sorted(expected.select("session_id", "session").collect())


def test_ordered_numbers_follow_the_key(spark):
    df = spark.createDataFrame([(k,) for k in ["b", "a", None, "c", "a2"]], "k string")
    got = [r.k for r in dense_number(df, [F.asc_nulls_last("k")], num_partitions=3).orderBy("id").collect()]
    assert got == ["a", "a2", "b", "c", None]


def test_upsert_sessions_keeps_given_keys(spark, data_root):
    from clickmart.operators.staging import upsert_sessions

    raw = T.read_input(spark, os.path.join(data_root, "odd"), "event_log")
    arriving = T.read_input(spark, os.path.join(data_root, "odd"), "event_feed")
    existing = build_sessions(raw)
    before = {r.session: r.session_id for r in existing.collect()}
    after = {r.session: r.session_id for r in upsert_sessions(existing, arriving, num_partitions=4).collect()}
    assert all(after[s] == k for s, k in before.items())
    new = sorted((s for s in after if s not in before), key=lambda s: (s is None, s.encode() if s else b""))
    assert [after[s] for s in new] == list(range(len(before) + 1, len(before) + len(new) + 1))
    feed_sessions = {r.session for r in arriving.select("session").distinct().collect()}
    assert set(after) == set(before) | feed_sessions


def test_arrival_lateness_matches_a_running_maximum(spark):
    from clickmart.operators.arrival import arrival_lateness

    # Made-up arrival sequence: mostly rising times, some late, some missing.
    times = [10.0, 20.0, 15.0, None, 40.0, 5.0, 41.0, 39.5, None, 100.0, 30.0, 101.0] * 7
    df = spark.createDataFrame([(t,) for t in times], "timestamp double").repartition(5)
    rows = sorted(arrival_lateness(df).collect(), key=lambda r: r.arrival)
    stored = [r.t for r in rows]
    newest = None
    for r, t in zip(rows, stored):
        want = None if newest is None or t is None else newest - t
        assert r.lateness_sec == want
        if t is not None:
            newest = t if newest is None else max(newest, t)


def test_reports_run_no_python_per_row(spark, data_root, capsys):
    events = T.read_input(spark, os.path.join(data_root, "sf0.001"), "event_log")
    builders = [reports.funnel_step_counts, reports.hourly_traffic, reports.purchase_to_outcome_time,
                reports.daily_new_user_retention, approx.approx_daily_unique_users]
    for build in builders:
        build(events).explain(mode="formatted")
        plan = capsys.readouterr().out
        # The input is read from Parquet, or from a checkpoint of it.
        assert "Scan parquet" in plan or "Scan ExistingRDD" in plan, build.__name__
        assert "PythonUDF" not in plan and "EvalPython" not in plan, build.__name__


def test_replaceable_header_rules(spark):
    from clickmart.functions.user_agent import Rule

    headers = spark.createDataFrame([("ShopApp/2.3 (Tizen 7.0)",)], "user_agent string")
    rules = [Rule(r"Tizen (\d+)\.(\d+)", "Tizen", 2)]
    row = parse_headers(headers, os_rules=rules).first()
    assert row.os == "Tizen" and "Tizen 7.0" in row.summary


@pytest.mark.parametrize("partitions", [1, 4, 16])
def test_next_row_across_pieces(spark, partitions):
    import random

    from clickmart.operators.keys import with_next_row

    # Made-up rows: one key holds most rows, so it spans several pieces.
    rnd = random.Random(3)
    rows = [("hot" if rnd.random() < 0.7 else f"k{rnd.randrange(20)}", rnd.randrange(500), i, f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, t int, seq int, v string")
    got = {r.seq: (r.next_v, r.next_t) for r in with_next_row(df, "k", ["t", "seq"], ["v", "t"], num_partitions=partitions).collect()}
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key_rows in by_key.values():
        key_rows.sort(key=lambda r: (r[1], r[2]))
        for a, b in zip(key_rows, key_rows[1:] + [None]):
            assert got[a[2]] == ((b[3], b[1]) if b else (None, None))


@pytest.mark.parametrize("partitions", [1, 7, 32])
def test_next_row_with_nulls(spark, partitions):
    import random

    from clickmart.operators.keys import with_next_row

    # Made-up rows with null keys and null order values; nulls sort first.
    rnd = random.Random(11)
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [(rnd.choice(keys), None if rnd.random() < 0.1 else rnd.randrange(50), i, f"v{i}") for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, t int, seq int, v string")
    got = {r.seq: r.next_v for r in with_next_row(df, "k", ["t", "seq"], ["v"], num_partitions=partitions).collect()}
    assert len(got) == len(rows)
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    for key_rows in by_key.values():
        key_rows.sort(key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        for a, b in zip(key_rows, key_rows[1:] + [None]):
            assert got[a[2]] == (b[3] if b else None)
