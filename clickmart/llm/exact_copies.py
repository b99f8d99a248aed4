"""Find exact copies of texts by sorting the corpus by content.

Sampled splitters cut the sort order into ranges, one per task. Each task sorts its
range on disk if need be, so equal texts stand side by side, and neighbours are
compared in full. Only a short prefix and a hash of each text serve as range keys,
which keeps the sample small; the sort itself ends on the text.

A text that holds a large share of all rows would make one range too long. Such texts
are few, and are found by counting first. Their rows get a slot each, and the
slots are settled by one row per slot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.sources.tables import ensure_checkpoint_dir, read_input

_PREFIX_CHARS = 16


def find_copies(
    docs: DataFrame,
    normalise: Callable[[Column], Column] | None = None,
    keep_largest: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id`` (id of the copy that stays),
    ``group_size``, ``kept`` and ``text_sha256``.

    The copy with the smallest id stays, or the largest with ``keep_largest``. Exactly
    one row of each group is kept, also where ids repeat. A null id stays only if the
    whole group has none. A null text equals an empty one. ``normalise`` is applied to
    the texts before they are compared.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (normalise(text) if normalise else text).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A range should hold 1/ranges of the rows, so at most 4 * ranges texts exceed a quarter of that.
    counts = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    share = max(total / ranges / 4, 100)
    common = counts.where(F.col("n") > share).select("hash", F.ceil(F.col("n") / share).alias("slots"))

    slot = F.coalesce(F.pmod(F.xxhash64("doc_id"), "slots"), F.lit(0))
    keyed = rows.join(F.broadcast(common), "hash", "left").select(
        "doc_id", "text", "hash", F.substring("text", 1, _PREFIX_CHARS).alias("prefix"), slot.alias("slot")
    )
    ranged = keyed.repartitionByRange(ranges, "prefix", "hash", "slot")
    first = F.col("doc_id").desc_nulls_last() if keep_largest else F.col("doc_id").asc_nulls_last()
    equal = Window.partitionBy("prefix", "hash", "slot", "text")
    runs = ranged.select(
        "doc_id",
        F.sha2("text", 256).alias("text_sha256"),
        "slot",
        F.row_number().over(equal.orderBy(first)).alias("place"),
        F.first("doc_id").over(equal.orderBy(first)).alias("run_keep"),
        F.count(F.lit(1)).over(equal).alias("run_size"),
    ).checkpoint()

    # Where a text has several slots, one row per slot decides between them.
    of_text = Window.partitionBy("text_sha256")
    keep = F.col("run_keep").desc_nulls_last() if keep_largest else F.col("run_keep").asc_nulls_last()
    heads = runs.where(F.col("place") == 1).join(
        runs.where(F.col("slot") > 0).select("text_sha256").distinct(), "text_sha256", "left_semi"
    )
    settled = heads.select(
        "text_sha256",
        "slot",
        F.first("run_keep").over(of_text.orderBy(keep, "slot")).alias("keep_id"),
        F.sum("run_size").over(of_text).alias("group_size"),
        (F.row_number().over(of_text.orderBy(keep, "slot")) == 1).alias("wins"),
    )
    return runs.join(settled, ["text_sha256", "slot"], "left").select(
        "doc_id",
        F.when(F.col("wins").isNull(), F.col("run_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", "run_size").alias("group_size"),
        ((F.col("place") == 1) & F.coalesce("wins", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def copies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of exact copies; the newest copy (largest id) stays."""
    return find_copies(read_input(spark, data_dir, "documents"), keep_largest=True)
