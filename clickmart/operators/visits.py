"""Which visit an event belongs to when its session id is lost, and which visits earn a sale.

One user can hold a tenth of all rows, so a user's rows are never gathered in one task:
times are compared by stretches of 300 seconds, and a user's visits are counted by ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.expressions import MICROS_PER_SECOND, elapsed_micros, is_event
from clickmart.operators.keys import running_totals
from clickmart.operators.sessions import ORGANIC, session_facts
from clickmart.sources.feed import LOAD_COLUMNS
from clickmart.sources.tables import ensure_checkpoint_dir

LONGEST_PAUSE = 300  # seconds between two events of a session


def find_lost_sessions(events: DataFrame, pause: int = LONGEST_PAUSE) -> DataFrame:
    """For each event without a session: ``seq``, ``candidates`` (sessions with an event of the
    same user at most ``pause`` seconds away) and ``session``, the candidate if it is the only one.
    """
    reach = pause * MICROS_PER_SECOND
    micros = elapsed_micros(F.lit("1970-01-01 00:00:00"), F.col("event_timestamp"))
    timed = events.select("seq", F.col("user_id").cast("long").alias("user_id"), "session", micros.alias("time"))
    timed = timed.withColumn("stretch", F.floor(F.col("time") / reach))
    # Within one stretch every event is near enough. In the next ones the first or last decides.
    known = timed.where("session IS NOT NULL AND user_id IS NOT NULL AND time IS NOT NULL").groupBy("user_id", "stretch", "session").agg(
        F.min("time").alias("first"), F.max("time").alias("last")
    )
    lost = timed.where("session IS NULL")
    near = F.explode(F.array(*[F.col("stretch") + k for k in (-1, 0, 1)])).alias("stretch")
    asked = lost.where("user_id IS NOT NULL AND time IS NOT NULL").select("user_id", "time", "stretch").distinct().select("user_id", "time", near)
    found = asked.join(known, ["user_id", "stretch"]).where((F.col("last") >= F.col("time") - reach) & (F.col("first") <= F.col("time") + reach))
    found = found.groupBy("user_id", "time").agg(F.count_distinct("session").alias("candidates"), F.min("session").alias("session"))
    return lost.drop("session").join(found, ["user_id", "time"], "left").select(
        "seq", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), F.when(F.col("candidates") == 1, F.col("session")).alias("session")
    )


def restore_sessions(events: DataFrame, found: DataFrame) -> DataFrame:
    """The events with the sessions of ``find_lost_sessions`` filled in and all else unchanged."""
    known = found.where("session IS NOT NULL").select("seq", F.col("session").alias("found"))
    filled = events.join(known, "seq", "left")
    return filled.select(*[F.coalesce("session", "found").alias(c) if c == "session" else F.col(c) for c in events.columns])


def sales_credit_by_channel(events: DataFrame) -> DataFrame:
    """Successful payments by the channel of their own visit, of the user's first visit, and
    with each split equally over the user's visits up to then."""
    ensure_checkpoint_dir(events.sparkSession)
    once = events.where(F.col("session").isNotNull()).groupBy(*LOAD_COLUMNS).agg(F.min("seq").alias("seq"))
    visits = session_facts(once).where("user_id IS NOT NULL AND first_time IS NOT NULL")
    organic = is_event("inflow_type", ORGANIC)
    visits = visits.select("user_id", "first_time", "first_seq", "inflow_type", "successes")
    order = ["user_id", "first_time", "first_seq"]
    totals = {"place": F.lit(1), "organic": F.when(organic, 1).otherwise(0)}
    counted = running_totals(visits, [F.col(c) for c in order], totals).checkpoint()
    # The totals run through all users; a user's first visit tells what to take off.
    first = F.min_by(F.struct("inflow_type", "place", (F.col("organic") - totals["organic"]).alias("organic")), "place")
    begins = counted.groupBy("user_id").agg(first.alias("first")).checkpoint()
    visit = counted.join(begins, "user_id").where("successes > 0")
    length = F.col("place") - F.col("first.place") + 1
    home = (F.col("organic") - F.col("first.organic")) / length

    def credit(channel, last, opening, shared):
        parts = [F.lit(x).alias(n) if isinstance(x, int) else x.alias(n) for n, x in zip(("last_visit", "first_visit", "shared"), (last, opening, shared), strict=True)]
        return F.struct(F.lit(channel).alias("inflow_type"), *parts)

    sales = F.col("successes")
    rows = []
    for channel, share in ((ORGANIC, home), ("ad", 1 - home)):
        own = [F.when(F.col(c) == channel, sales).otherwise(0) for c in ("inflow_type", "first.inflow_type")]
        rows.append(credit(channel, *own, sales * share))
    credits = visit.select(F.inline(F.array(*rows))).groupBy("inflow_type").agg(*[F.sum(c).alias(c) for c in ("last_visit", "first_visit", "shared")])
    channels = counted.select("inflow_type").distinct().join(credits, "inflow_type", "left")
    return channels.select("inflow_type", *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (("last_visit", "long"), ("first_visit", "long"), ("shared", "double"))])
