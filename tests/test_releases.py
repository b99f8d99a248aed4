"""Releases: all tables switch together, a failed build is never shown, and a repeated load
is undone once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickmart.operators import marts
from clickmart.plans import releases
from clickmart.sources import tables as T
from clickmart.sources.feed import RAW_SCHEMA


@pytest.fixture(scope="module")
def events(spark):
    """Made-up events of three sessions, whose first five were loaded twice."""
    rows = []
    for n, kind in enumerate(["main", "purchase", "fail", "success", None, "purchase", "product"]):
        time = dt.datetime(2026, 3, 1, 0, n) if n != 4 else None
        user = None if n == 4 else n % 2
        rows.append((n + 1, user, None, "agent", "desktop", "Windows", "Chrome", "1.2.3.4", "u", f"s{n % 3}" if n != 4 else None, kind, time))
    again = [(20 + k, *r[1:]) for k, r in enumerate(rows[:5])]
    names = ["seq", "user_id", "user_name", "user_agent", "device", "os", "browser", "ip", "url", "session", "event_type", "event_timestamp"]
    types = {f.name: f.dataType.simpleString() for f in RAW_SCHEMA.fields}
    return spark.createDataFrame(rows + again, ", ".join(f"{n} {types[n]}" for n in names))


def sizes(spark, database):
    return {name: spark.table(f"{database}.{name}").count() for name in releases.TABLES}


def test_repair_keeps_first_copies_and_runs_once(spark, events):
    db = T.run_database(spark, "repair")
    releases.build_release(events, db)
    changed = {(r.mart, r.key_1, r.measure): (r.before, r.after) for r in releases.repair_repeated_loads(spark, db).collect()}
    assert sorted(r.seq for r in spark.table(f"{db}.{releases.RAW}").collect()) == [1, 2, 3, 4, 5, 6, 7]
    assert changed["mart_error_rate", "desktop", "error_count"] == (2, 1)
    assert not {m for _, _, m in changed} & {"session_count", "user_count", "avg_session_duration_sec"}
    assert releases.repair_repeated_loads(spark, db).collect() == []
    assert releases.current_release(spark, db) == 2


def test_failed_build_is_never_shown(spark, events, monkeypatch):
    db = T.run_database(spark, "repair")
    releases.build_release(events, db)
    before = sizes(spark, db)
    monkeypatch.setattr(marts, "error_rate", lambda staged: staged.select(F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        releases.repair_repeated_loads(spark, db)
    assert sizes(spark, db) == before and before[releases.RAW] == 12
    monkeypatch.undo()
    assert releases.repair_repeated_loads(spark, db).count() > 0
    assert sizes(spark, db)[releases.RAW] == 7 and releases.current_release(spark, db) == 3


def test_views_read_one_release_only(spark, events):
    db = T.run_database(spark, "repair")
    releases.build_release(events, db)
    plan = spark.table(f"{db}.{releases.RAW}")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(release" in plan and "Subquery" in plan


def test_empty_log(spark, events):
    db = T.run_database(spark, "repair")
    releases.build_release(events.limit(0), db)
    assert releases.repair_repeated_loads(spark, db).collect() == []
