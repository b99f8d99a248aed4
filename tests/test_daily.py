"""The daily run: after each load every table equals a full rebuild, a day counts once, and
a run that broke off leaves no trace."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickmart.plans import daily, warehouse
from clickmart.sources import tables as T
from compare import assert_same_rows

SCHEMA = (
    "id long, user string, user_agent string, ip string, url string, session string, event_type string,"
    " timestamp double, delivery_no long, received_at timestamp_ntz"
)
START = dt.datetime(2026, 3, 1)


@pytest.fixture(scope="module")
def deliveries(spark):
    """Made-up deliveries over four days: sessions go on for days, lose their first row to
    lateness, are shared by users, and some rows come again."""
    draw = random.Random(11)
    rows = []
    for n in range(300):
        day = draw.choice([0, 0, 1, 2])
        received = START + dt.timedelta(days=day, seconds=draw.randrange(0, 86400, 600))
        time = draw.choice([None, 1772323200.0 + draw.randrange(0, 300000, 7)])
        kind = draw.choice(["main", "product", "click", "purchase", "success", "fail", None, "Main"])
        session = draw.choice([None, "hot", "hot", *[f"s{k}" for k in range(60)]])
        user = draw.choice([1, 2, 3, 4])
        agent = draw.choice([None, "Mozilla/5.0 (Windows NT 10.0) Chrome/120.0.0.0", "Mozilla/5.0 (iPhone; CPU iPhone OS 17_1 like Mac OS X)"])
        rows.append((user, draw.choice(["a", None]), agent, "1.2.3.4", "shop.example", session, kind, time, n, received))
    return spark.createDataFrame(rows + [(*r[:8], 1000 + r[8], r[9] + dt.timedelta(days=1)) for r in rows[:20]], SCHEMA)


def state(spark, database):
    """All tables in a form that doesn't depend on which keys sessions got."""
    keys = daily.current(spark, database, T.SESSIONS)
    staged = daily.current(spark, database, T.STAGING).join(keys, "session_id").drop("session_id")
    found = {name: daily.current(spark, database, name).collect() for name in [*daily.SUMS, T.USERS, daily.RAW]}
    return found | {T.STAGING: staged.collect(), T.SESSIONS: keys.select("session").collect()}


def rebuilt(spark, database):
    full = T.run_database(spark, "full")
    raw = daily.current(spark, database, daily.RAW)
    warehouse.build_warehouse(raw, database=full)
    keys = spark.table(f"{full}.{T.SESSIONS}")
    staged = spark.table(f"{full}.{T.STAGING}").join(keys, "session_id").drop("session_id")
    found = {name: spark.table(f"{full}.{name}").collect() for name in [*daily.SUMS, T.USERS]}
    return found | {daily.RAW: raw.collect(), T.STAGING: staged.collect(), T.SESSIONS: keys.select("session").collect()}


def assert_same(actual, expected):
    for name, rows in expected.items():
        assert_same_rows(actual[name], rows, name)


def test_every_day_equals_a_full_rebuild(spark, deliveries):
    database = T.run_database(spark, "days")
    known = {}
    for day in (1, 2, 4):
        sofar = deliveries.where(F.col("received_at") < F.lit(START + dt.timedelta(days=day)))
        log = daily.run_daily_loads(sofar, database)
        assert log.agg(F.sum("loaded_rows")).first()[0] == sofar.count()
        assert_same(state(spark, database), rebuilt(spark, database))
        keys = {r.session: r.session_id for r in daily.current(spark, database, T.SESSIONS).collect()}
        assert known.items() <= keys.items() and sorted(keys.values()) == list(range(1, len(keys) + 1))
        known = keys
    order = daily.current(spark, database, daily.RAW).orderBy("seq").select("user_id", "session").collect()
    arrived = deliveries.orderBy("received_at", "delivery_no").select("id", "session").collect()
    assert [tuple(r) for r in order] == [tuple(r) for r in arrived]


def test_waiting_days_reruns_and_broken_runs(spark, deliveries, monkeypatch):
    alone, together = T.run_database(spark, "alone"), T.run_database(spark, "together")
    for day in (1, 2, 4):
        one_by_one = daily.run_daily_loads(deliveries.where(F.col("received_at") < F.lit(START + dt.timedelta(days=day))), alone)

    finish = daily._finish_load

    def stop_at_third(spark, database, start, finished):
        if finished == 2:
            raise InterruptedError
        finish(spark, database, start, finished)

    monkeypatch.setattr(daily, "_finish_load", stop_at_third)
    with pytest.raises(InterruptedError):
        daily.run_daily_loads(deliveries, together)
    assert spark.table(f"{together}.{daily.LOADS}").count() == 2
    assert_same(state(spark, together), rebuilt(spark, together))

    monkeypatch.undo()
    at_once = daily.run_daily_loads(deliveries, together)
    assert_same_rows(at_once.collect(), one_by_one.collect(), "log")
    before = state(spark, together)
    assert_same(before, state(spark, alone))
    assert daily.run_daily_loads(deliveries, together).count() == 4
    assert_same(state(spark, together), before)


def test_no_deliveries(spark, deliveries):
    assert daily.run_daily_loads(deliveries.limit(0), T.run_database(spark, "none")).collect() == []
