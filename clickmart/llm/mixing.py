"""Mix documents of several sources so that each source gets its target share of words.

Sources share the corpus size by weight, but none gets more than a few times its own
size; what it can't use goes to the others by weight. A source's documents are then
drawn by systematic sampling: each has the same expected number of copies, these add up
along the source's documents, one random offset is added, and a document is emitted
once for each whole number that its stretch crosses. Documents are lined up by size, so
long and short ones are drawn in proportion and the source's words come near the target.

The line is cut into ranges over many tasks; a range begins at the number of documents
in the ranges before it. No task holds a whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.sources.tables import ensure_checkpoint_dir, read_input

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source_no``, ``source``, ``source_size``, ``target`` from rows with ``source, size``.

    Sources in code point order, null last, take the weights in turn. One row per source,
    so the windows over all of them stay small.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    no = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod("source_no", F.lit(len(weights))) + 1)
    sources = sources.withColumn("source_no", no - 1).withColumn("weight", weight)
    # Sources fill up in order of limit by weight. With all before a source full, the
    # rest is shared by the others' weights; the first that its share doesn't fill sets the level.
    limit = F.col("source_size") * F.lit(most_copies)
    order = Window.orderBy(limit / F.col("weight"), "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(after)
    sources = sources.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") <= limit)
    settled = F.min(F.when(F.col("open"), F.struct(limit / F.col("weight"), "source_no", "level"))).over(every)["level"]
    target = F.least(limit.cast("double"), F.coalesce(settled * F.col("weight"), limit.cast("double")))
    return sources.select("source_no", "source", "source_size", target.alias("target"))


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    most_copies: int = MOST_COPIES,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (the source's) and ``copies`` (how often the mix takes the document).

    Null and empty texts have size 0. A null source is a source of its own. The result
    depends on the rows and ``seed`` only, not on how they are stored; rows with equal
    id, source and size may swap their copies.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    size = F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size")).checkpoint()
    targets = source_targets(sized, weights, most_copies).checkpoint()

    line = ["source", "size", "draw", "doc_id"]
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .repartitionByRange(ranges, *line)
        .sortWithinPartitions(*line)
        .select("doc_id", "source", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
        .checkpoint()
    )
    # A source is one stretch of rows in each range; at most ranges + sources such stretches exist.
    stretches = ranged.groupBy("source", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select("source", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    known = stretches.join(targets, stretches["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    rows = ranged.join(known, ranged["source"].eqNullSafe(known["source"]) & (ranged["part"] == known["part"])).drop(known["source"], known["part"])

    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    place = F.col("row") + F.col("shift")
    # Whole copies are the same for all; only the fraction has to add up to cross a boundary.
    part = expected - F.floor(expected)
    crossed = F.floor(offset + part * (place + 1)) - F.floor(offset + part * place)
    return rows.select("doc_id", "source", "size", "source_size", "target", (F.floor(expected) + crossed).alias("copies"))


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, in words, beside its source's size and target."""
    plan = plan_mix(read_input(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
