"""Find the places of given word phrases in whole texts, without Python.

Words are runs of ASCII letters (lower-cased), digits and non-ASCII characters.
Each phrase is looked up by its rarest words only, so common words cost one failed
probe. The words around a hit are at hand to compare: texts are cut into short
overlapping segments first, as carrying a whole text along with each of its words
would cost the square of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEGMENT = 32  # words looked up per segment


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else; ``lower`` is faster where all is ASCII."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def words_of(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), _BETWEEN_WORDS), "")


def count_words(docs: DataFrame, text_col: str, phrases: DataFrame) -> DataFrame:
    """``word, n``: how often each word of ``phrases.words`` stands in all texts of ``docs``.

    The vocabulary is as bounded as ``phrases``, which the callers bound."""
    vocabulary = phrases.select(F.explode("words").alias("word")).distinct()
    seen = docs.select(F.explode_outer(words_of(F.col(text_col))).alias("word"))
    counts = seen.join(F.broadcast(vocabulary), "word").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return vocabulary.join(counts, "word", "left").select("word", F.coalesce("n", F.lit(0)).alias("n"))


def with_anchors(phrases: DataFrame, counts: DataFrame, per_phrase: int = 1) -> DataFrame:
    """One row per phrase and each of its ``per_phrase`` rarest words: adds ``word`` and
    ``offset``, its position in the phrase. ``phrases`` has ``phrase`` and ``words``.

    Where it has ``key_at`` and ``key_words`` too, only this part of a phrase must stand in
    a text, so the words are taken from there."""
    at = phrases.select("*", F.posexplode("words").alias("offset", "word")).join(counts, "word")
    if "key_at" in phrases.columns:
        at = at.where((F.col("offset") >= F.col("key_at")) & (F.col("offset") < F.col("key_at") + F.col("key_words")))
    rarest = Window.partitionBy("phrase").orderBy("n", "offset")
    return at.withColumn("_rank", F.row_number().over(rarest)).where(F.col("_rank") <= per_phrase).drop("_rank", "n")


def places(docs: DataFrame, id_col: str, text_col: str, anchored: DataFrame, longest: int) -> DataFrame:
    """Where a phrase may stand: every column of ``anchored``, with ``doc_id``, ``text_hash``,
    ``n_words``, ``start`` (first word, from 0) and ``found`` (the words that stand there).
    A phrase must lie inside the text, or only its key where ``anchored`` has ``key_at`` and
    ``key_words``. Then ``start`` can be negative, and ``found`` has empty words before the
    text's begin and ends with the text.

    Each row of ``docs`` also gives one row whose ``phrase`` is null, so that documents
    without a hit stay. ``anchored`` is broadcast; callers bound it. ``longest`` is the
    number of words of the longest phrase.
    """
    words = docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"), words_of(F.col(text_col)).alias("_words")
    ).withColumn("n_words", F.size("_words").cast("long"))
    margin = longest - 1

    def segment(at: Column) -> Column:
        low = F.greatest(at - margin, F.lit(0))
        return F.struct(at.alias("_at"), low.alias("_low"), F.slice("_words", low + 1, at + _SEGMENT + margin - low).alias("_near"))

    starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - 1, F.lit(0)), F.lit(_SEGMENT))
    cut = words.select("doc_id", "text_hash", "n_words", F.inline_outer(F.transform(starts, segment)))
    own = F.slice("_near", F.col("_at") - F.col("_low") + 1, _SEGMENT)
    # The empty word at the end of a text's first segment stands for the text itself.
    own = F.when(F.col("_at") == 0, F.concat(own, F.array(F.lit("")))).otherwise(own)
    probes = cut.select("*", F.posexplode_outer(own).alias("_pos", "word"))
    whole = anchored.sparkSession.range(1).select(F.lit("").alias("word"))
    lookup = anchored.unionByName(whole, allowMissingColumns=True)
    start = F.col("_at") + F.col("_pos") - F.col("offset")
    hits = probes.join(F.broadcast(lookup), "word").withColumn("start", start)
    found = F.slice("_near", F.greatest(F.col("start") - F.col("_low"), F.lit(0)) + 1, F.size("words") + F.least("start", F.lit(0)))
    first, size = F.col("start"), F.size("words")
    if "key_at" in anchored.columns:
        first, size = first + F.col("key_at"), F.col("key_words")
        found = F.when(F.col("start") < 0, F.concat(F.array_repeat(F.lit(""), -F.col("start")), found)).otherwise(found)
    inside = (first >= 0) & (first + size <= F.col("n_words"))
    return (
        hits.where(F.col("phrase").isNull() | inside)
        .withColumn("found", F.when(F.col("phrase").isNotNull(), found))
        .drop("_at", "_low", "_near", "_pos", "word", "offset")
    )


def per_document(hits: DataFrame, *columns: Column) -> DataFrame:
    """One row per row of the input documents from rows of ``places``: ``doc_id``,
    ``text_hash``, ``n_words`` and the aggregates ``columns``, which must not count a place
    twice.

    Rows with equal id and text have equal results, so they are worked out once and
    given out as often as the rows occur.
    """
    rows = F.count_if(F.col("phrase").isNull())
    grouped = hits.groupBy("doc_id", "text_hash").agg(F.max("n_words").alias("n_words"), rows.alias("_rows"), *columns)
    return grouped.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int")))).drop("_row", "_rows")
