"""Tell which languages a text is written in, and how much of it in each.

The model holds the share of each letter trigram per language, counted over the
labelled texts. A text is seen as a mixture: expectation-maximisation finds the language
proportions under which its trigrams are most likely. Since more languages always fit
better, each one has to earn its place: starting from all, the least used is dropped as
long as the likelihood, less a penalty per language, doesn't fall.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.llm.word_hashes import blocks, mix
from clickmart.sources.tables import read_input

BUCKETS = 1 << 15  # trigrams are hashed to so many numbers; bounds the model to 256 kB a language
ROUNDS = 12
PENALTY = 3.0  # log-likelihood that one more language must add, times log of the text's trigrams

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_FOLD = np.where(_LETTER, np.arange(256), 32).astype(np.uint64)
_FOLD[65:91] += np.uint64(32)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """A bucket for each byte of a block: of its trigram of letters, anything else being a
    space, or -1 where the trigram holds no letter."""
    c = _FOLD[data]
    # The second byte of a capital letter with accent, folded to the small one.
    c[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F)] += np.uint64(32)
    c = np.concatenate(([np.uint64(32)], c, [np.uint64(32)]))
    key = (c[:-2] << np.uint64(16)) | (c[1:-1] << np.uint64(8)) | c[2:]
    bucket = (mix(key) % np.uint64(BUCKETS)).astype(np.int64)
    return np.where(c[1:-1] == 32, -1, bucket)


def has_letter(text: Column) -> Column:
    """Whether a text holds a letter of any script; false for null."""
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def train(docs: DataFrame, text_col: str = "text", label_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """``(languages, log_shares)`` from all rows with a text and a label.

    Tasks add up their trigrams by language and send at most BUCKETS sums for each. The
    driver gets the model, whose size depends on the number of languages alone.
    """
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()).select(text_col, label_col)

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column(1).to_pylist(), dtype=object)
            for first, data, offsets in blocks(batch.column(0)):
                bucket = _trigrams(data)
                own, number = np.unique(labels[first : first + len(offsets) - 1].astype(str), return_inverse=True)
                cell = np.repeat(number, np.diff(offsets)) * BUCKETS + bucket
                found = np.bincount(cell[bucket >= 0], minlength=len(own) * BUCKETS).reshape(-1, BUCKETS)
                for label, row in zip(own, found, strict=True):
                    sums[str(label)] = sums.get(str(label), 0) + row
        for label, row in sums.items():
            at = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(at), pa.string()), pa.array(at), pa.array(row[at])], names=["label", "bucket", "n"])

    counts = labelled.mapInArrow(count, "label string, bucket long, n long").groupBy("label", "bucket").agg(F.sum("n").alias("n"))
    model = counts.groupBy("label").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("ns")).collect()
    model.sort(key=lambda r: r.label)
    table = np.full((len(model), BUCKETS), 0.5)
    for k, r in enumerate(model):
        table[k, r.buckets] += r.ns
    return [r.label for r in model], np.log(table / table.sum(axis=1, keepdims=True))


def mixture(shares: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Language proportions of one text and its log-likelihood.

    ``shares``: of each distinct trigram (column) in each language (row)."""
    weights = np.full(len(shares), 1 / len(shares))
    for _ in range(ROUNDS if len(shares) > 1 else 0):
        joint = weights[:, None] * shares
        weights = (joint * (counts / joint.sum(axis=0))).sum(axis=1) / counts.sum()
    return weights, float(np.log(weights @ shares) @ counts)


def languages_of(log_shares: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Proportions of all languages in one text, 0 for those that don't earn their place."""
    distinct, counts = np.unique(buckets, return_counts=True)
    logs = log_shares[:, distinct]
    shares = np.exp(logs - logs.max(axis=0))
    chosen = np.arange(len(shares))
    weights, fit = mixture(shares, counts)
    penalty = PENALTY * np.log(counts.sum() + 1)
    while len(chosen) > 1:
        # Of two languages left, the better alone may be either: try both.
        drops = [np.argmin(weights)] if len(chosen) > 2 else [0, 1]
        tried = [(np.delete(chosen, d), *mixture(shares[np.delete(chosen, d)], counts)) for d in drops]
        fewer, fewer_weights, fewer_fit = max(tried, key=lambda t: t[2])
        if fewer_fit < fit - penalty:
            break
        chosen, weights, fit = fewer, fewer_weights, fewer_fit
    result = np.zeros(len(shares))
    result[chosen] = weights
    return result


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with all its columns and ``language`` (the main one,
    ``und`` without any letter or model), ``language_score`` (its proportion) and
    ``languages`` (map of proportions).

    Columns of these names in ``docs`` are replaced. Null and empty texts are ``und``.
    """
    names, log_shares = model
    own = [c for c in docs.columns if c not in ("language", "language_score", "languages")]
    text_at = own.index(text_col)
    out_names = [*own, "language", "language_score", "languages"]

    def predict(batches):
        for batch in batches:
            language, score, mixed = [], [], []
            *columns, lettered = batch.columns
            lettered = lettered.to_pylist()
            for first, data, offsets in blocks(batch.column(text_at)):
                bucket = _trigrams(data)
                for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True), first):
                    found = bucket[a:b]
                    found = found[found >= 0]
                    if not lettered[row] or not names:
                        language.append("und"), score.append(0.0), mixed.append([])
                        continue
                    weights = languages_of(log_shares, found)
                    best = int(np.argmax(weights))
                    language.append(names[best]), score.append(float(min(1.0, weights[best])))
                    mixed.append([(names[k], float(weights[k])) for k in np.flatnonzero(weights)])
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(language, pa.string()), pa.array(score, pa.float64()), pa.array(mixed, pa.map_(pa.string(), pa.float64()))],
                names=out_names,
            )

    schema = docs.select(*own).schema.add("language", "string").add("language_score", "double").add("languages", T.MapType(T.StringType(), T.DoubleType()))
    # Bytes don't tell a letter from another sign beyond ASCII, so Spark looks for one.
    return docs.select(*own, has_letter(F.col(text_col)).alias("_has_letter")).mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by id, that the model doesn't learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from three quarters of the labels."""
    docs = read_input(spark, data_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language").alias("lang_pred"), F.col("language_score").alias("score"))
