"""How late feed rows arrive: event time against the newest time already seen.

A streaming load has to wait for late rows before it closes a window; this
report measures, for each row of the feed in arrival order, how far its
event time lies behind the newest event time delivered before it, and
counts the rows beyond a ladder of thresholds. Arrival order is the order
in which the feed's rows are stored (rows within a file, files in scan
order).

The running maximum is computed without a global sort: rows are numbered in
storage order partition by partition, each partition computes its own
running maximum, and a small broadcast table carries the maximum of all
earlier partitions into each one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions.expressions import percent
from clickmart.operators.keys import number_rows

# Lateness thresholds in seconds: a minute, ten minutes, an hour, six hours,
# a day and a week.
THRESHOLDS = [60, 600, 3_600, 21_600, 86_400, 604_800]


def arrival_lateness(feed: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Per feed row: its arrival position and how many seconds its event time
    lies behind the newest time seen before it (NULL for the first timed row
    and for rows without a time)."""
    numbered = number_rows(feed.select(F.col(time_col).alias("t")), start=1, id_col="arrival", stable=True)
    parts = numbered.withColumn("_part", F.spark_partition_id())
    before_in_part = Window.partitionBy("_part").orderBy("arrival").rowsBetween(Window.unboundedPreceding, -1)
    running = parts.withColumn("_seen", F.max("t").over(before_in_part))
    part_max = parts.groupBy("_part").agg(F.max("t").alias("_part_max"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = part_max.select("_part", F.max("_part_max").over(earlier).alias("_carried"))
    joined = running.join(F.broadcast(carried), "_part")
    newest_before = F.greatest(F.col("_seen"), F.col("_carried"))
    return joined.select("arrival", "t", (newest_before - F.col("t")).alias("lateness_sec"))


def feed_arrival_lateness(feed: DataFrame, thresholds: list[int] | None = None) -> DataFrame:
    """Rows arriving more than each threshold behind the newest time seen.

    One row per threshold: ``late_rows`` beyond it, their share of the timed
    rows, and the largest lateness seen.
    """
    thresholds = thresholds or THRESHOLDS
    late = arrival_lateness(feed)
    counts = late.agg(
        F.count("t").alias("timed_rows"),
        F.max("lateness_sec").alias("max_lateness_sec"),
        *[F.count_if(F.col("lateness_sec") > F.lit(float(s))).alias(f"over_{s}") for s in thresholds],
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(s).cast("long").alias("threshold_sec"), F.col(f"over_{s}").alias("late_rows")) for s in thresholds])
    )
    stacked = counts.select("timed_rows", "max_lateness_sec", rows.alias("r")).select("r.*", "timed_rows", "max_lateness_sec")
    return stacked.select(
        "threshold_sec",
        F.col("late_rows").cast("long"),
        percent(F.col("late_rows"), F.col("timed_rows")).alias("late_share"),
        F.col("max_lateness_sec").cast("double"),
    )
