"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes what the one before kept and passes on documents with the same columns,
whatever they are called: its own values stand beside the row, never in it. In between,
documents are stored as Parquet in the session's shared folder, so a lost executor costs at
most the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import decontaminate, exact_copies, language, mixing, near_copies
from clickmart.sources.tables import read_input, shared_dir


def _beside(docs: DataFrame, **values: Column) -> DataFrame:
    """Each document as one column ``row``, with ``values`` beside it."""
    return docs.select(F.struct("*").alias("row"), *[v.alias(name) for name, v in values.items()])


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` less the rows whose id and text are in ``found``. Ids can repeat or be null,
    so an id alone doesn't name a document."""
    rows = _beside(docs, id=F.col("doc_id"), hash=F.xxhash64("text"))
    gone = found.select(F.col("doc_id").alias("gone"), "text_hash").distinct()
    same = (rows["hash"] == gone["text_hash"]) & rows["id"].eqNullSafe(gone["gone"])
    return rows.join(gone, same, "left_anti").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; fill in missing language labels. They stay null
    where no document has a label to learn from."""
    rows = docs.where(language.has_letter(F.col("text"))).select("text", F.struct("*").dropFields("text").alias("row"))
    found = language.identify(rows, language.train(docs))
    known = F.when(F.col("language") != "und", F.col("language"))
    columns = {"text": F.col("text"), "lang": F.coalesce("row.lang", known)}
    return found.select(*[columns.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text: the one with the smallest id."""
    kept = exact_copies.find_copies(docs).where("kept").select(F.col("doc_id").alias("keep"), "text_sha256")
    rows = _beside(docs, id=F.col("doc_id"), digest=F.sha2(F.coalesce("text", F.lit("")), 256))
    rows = rows.join(kept, (rows["digest"] == kept["text_sha256"]) & rows["id"].eqNullSafe(kept["keep"]), "left_semi")
    # Rows that are equal in id and text are one document.
    return rows.dropDuplicates(["id", "digest"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id."""
    return _without(docs, near_copies.find_near_copies(docs).where(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    found = decontaminate.find_contamination(docs, read_input(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources come near their target shares. A last column numbers
    the draws of one document from 1; it is called ``copy``, or ``copy_2`` and so on where
    documents have such a column. Rows with equal id and source are drawn alike."""
    plan = mixing.plan_mix(docs).groupBy("doc_id", "source").agg(F.max("copies").cast("int").alias("copies"))
    plan = plan.where("copies > 0").withColumnsRenamed({"doc_id": "drawn_id", "source": "drawn_source"})
    rows = _beside(docs, id=F.col("doc_id"), origin=F.col("source"))
    drawn = rows.join(plan, rows["id"].eqNullSafe(plan["drawn_id"]) & rows["origin"].eqNullSafe(plan["drawn_source"]))
    taken = {c.lower() for c in docs.columns}
    free = next(name for name in ["copy", *[f"copy_{k}" for k in range(2, len(taken) + 3)]] if name not in taken)
    return drawn.select("row.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(free))


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the drawn documents."""
    folder = shared_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_input(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
