"""Releases of the warehouse: all its tables change for readers at the same moment.

Each release adds a partition to every table: the raw events and the seven tables derived
from them. Readers use views, which show the newest finished release. What counts as
finished stands in one small table, so a single row added there switches all views. A
build that fails is never shown, and its number isn't used again.

Earlier releases stay on disk until their partitions are dropped. One release is built at
a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import DEFAULT_HOST
from clickmart.operators import marts, staging
from clickmart.operators.quality import RAW_VALUE_COLUMNS
from clickmart.sources import tables as T
from clickmart.sources.mart_delivery import MARTS, mart_measures

RAW = "raw_event_log"
RELEASES = "releases"
TABLES = [RAW, T.USERS, T.SESSIONS, T.STAGING, *MARTS]


def of_release(spark: SparkSession, database: str, name: str, release: int) -> DataFrame:
    """A table as it is in one release."""
    return spark.table(f"{database}.{name}_releases").where(F.col("release") == release).drop("release")


def current_release(spark: SparkSession, database: str) -> int:
    """The release that readers see."""
    return spark.table(f"{database}.{RELEASES}").where("finished").agg(F.max("release")).first()[0]


def _log(spark: SparkSession, database: str, release: int, finished: bool) -> None:
    row = spark.createDataFrame([(release, finished)], "release bigint, finished boolean")
    row.coalesce(1).write.mode("append").insertInto(f"{database}.{RELEASES}")


def build_release(raw: DataFrame, database: str, host: str = DEFAULT_HOST) -> int:
    """Store ``raw`` and all tables derived from it as a new release, show it to readers and
    return its number. ``raw`` may be read from an earlier release."""
    spark = raw.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{RELEASES} (release bigint, finished boolean) USING parquet")
    release = (spark.table(f"{database}.{RELEASES}").agg(F.max("release")).first()[0] or 0) + 1
    _log(spark, database, release, finished=False)

    def store(rows: DataFrame, name: str) -> DataFrame:
        numbered = rows.withColumn("release", F.lit(release).cast("long"))
        numbered.write.mode("append").format("parquet").partitionBy("release").saveAsTable(f"{database}.{name}_releases")
        return of_release(spark, database, name, release)

    events = store(raw, RAW)
    store(staging.build_users(events), T.USERS)
    keys = store(staging.build_sessions(events), T.SESSIONS)
    staged = store(staging.build_staging(events, keys, host), T.STAGING)
    for name, build in (
        (T.MART_USER_PATTERN, marts.user_pattern),
        (T.MART_CONVERSION_RATE, marts.conversion_rate),
        (T.MART_ERROR_RATE, marts.error_rate),
        (T.MART_AVG_SESSION_DURATION, marts.avg_session_duration),
    ):
        store(build(staged), name)

    for name in TABLES:
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {database}.{name} AS SELECT * EXCEPT (release) FROM {database}.{name}_releases"
            f" WHERE release = (SELECT max(release) FROM {database}.{RELEASES} WHERE finished)"
        )
    _log(spark, database, release, finished=True)
    return release


def changed_measures(spark: SparkSession, database: str, before: int, after: int) -> DataFrame:
    """Every value of the marts that differs between two releases: ``mart, key_1, key_2,
    key_3, measure, before, after``. A value that one release lacks is null there."""
    place = ["mart", "key_1", "key_2", "key_3", "measure"]
    sides = []
    for release, own, other in ((before, "before", "after"), (after, "after", "before")):
        for name in MARTS:
            values = mart_measures(of_release(spark, database, name, release), name)
            sides.append(values.select(*place, F.col("value").alias(own), F.lit(None).cast("decimal(20,2)").alias(other)))
    both = sides[0]
    for side in sides[1:]:
        both = both.unionByName(side)
    # Grouping puts null keys together, which a join would need null-safe comparisons for.
    values = both.groupBy(*place).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return values.where(~F.col("before").eqNullSafe(F.col("after")))


def repair_repeated_loads(spark: SparkSession, database: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Undo loads that ran twice, and return the mart values that this corrects.

    Of raw events that are equal in all but their load number ``seq``, the lowest number
    stays, and all tables are built again as a new release. Where no event is stored twice,
    nothing changes.
    """
    before = current_release(spark, database)
    events = of_release(spark, database, RAW, before)
    # Equal events have equal digests, which are much shorter.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in RAW_VALUE_COLUMNS])), 256))
    if events.groupBy(F.substring(digest, 1, 16)).count().where("count > 1").isEmpty():
        return changed_measures(spark, database, before, before)
    once = events.groupBy(*RAW_VALUE_COLUMNS).agg(F.min("seq").alias("seq")).select(*events.columns)
    return changed_measures(spark, database, before, build_release(once, database, host))
