"""Find benchmark passages in documents, so that a model isn't trained on its tests.

A document is hit where it holds ten consecutive words of a benchmark item (all of a
shorter item). That is a containment join of word sets with order: each window of an
item is a set that a stretch of the document must hold whole. With full containment
asked for, one token of a window suffices as its prefix, and the rarest one is the
cheapest. So windows are ordered by how often their words stand in the corpus, joined
by the rarest word, placed by its position, bounded by the text's ends, and compared
word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.phrases import count_words, per_document, places, with_anchors, words_of
from clickmart.sources.tables import ensure_checkpoint_dir, read_input

WINDOW_WORDS = 10
WINDOWS_PER_PASS = 500_000  # broadcast at once, about 100 MB; more windows take more passes


def item_windows(items: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """``phrase`` (number), ``words``, ``items``: the distinct windows of all items."""
    words = items.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - width + 1, F.lit(1)))
    windows = words.select("item", F.explode(F.transform(starts, lambda k: F.slice("w", k, width))).alias("words"))
    # An item without id still marks documents; it has no name to list.
    return windows.groupBy("words").agg(F.collect_set("item").alias("items")).withColumn("phrase", F.xxhash64("words"))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    width: int = WINDOW_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash`` (Spark's ``xxhash64``, which tells
    texts with the same id apart), ``n_words``, ``hits`` (array of ``start, length``, sorted),
    ``n_hit`` (words inside any hit) and ``items`` (their ids as sorted strings). Null or
    empty texts have no words and no hits."""
    ensure_checkpoint_dir(docs.sparkSession)
    windows = item_windows(items, item_id_col, item_text_col, width).checkpoint()
    passes = max(1, -(-windows.count() // WINDOWS_PER_PASS))
    blocks = [windows.where(F.pmod("phrase", F.lit(passes)) == k) for k in range(passes)]
    found = []
    for k, block in enumerate(blocks):
        anchored = with_anchors(block, count_words(docs, text_col, block))
        hits = places(docs, id_col, text_col, anchored, width)
        # Each pass yields a row for the text itself; one is enough.
        keep = F.col("phrase").isNull() if k == 0 else F.lit(False)
        found.append(hits.where(keep | (F.col("found") == F.col("words"))).withColumn("length", F.size("words")).drop("words", "found"))
    hits = reduce(DataFrame.unionByName, found)
    place = F.when(F.col("phrase").isNotNull(), F.struct("start", "length"))
    result = per_document(
        hits,
        F.array_sort(F.collect_set(place)).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    )
    # Hits are sorted by start, so each adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, x: F.struct(
            (a["n"] + F.greatest(F.lit(0), x["start"] + x["length"] - F.greatest(a["end"], x["start"]))).alias("n"),
            F.greatest(a["end"], x["start"] + x["length"]).alias("end"),
        ),
        lambda a: a["n"].cast("long"),
    )
    return result.withColumn("n_hit", covered)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: words hit and the items they come from."""
    found = find_contamination(read_input(spark, data_dir, "documents"), read_input(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
