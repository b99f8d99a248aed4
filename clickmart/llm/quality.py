"""Score the quality of texts with a factorisation machine.

A text is a short list of features: its distinct words, hashed; how its characters and
words are made up, each statistic as the one of its bins that holds; and metadata. The
machine gives each feature a weight and a short vector. Any two features of a text
interact by the inner product of their vectors, so "many capitals" can mean one thing
among prose words and another in a list of codes. All pairs together cost no more than
one pass over the features: the sum over pairs is half of the squared sum less the sum of
squares.

The machine is trained on a bounded sample of labelled rows and scores every text whole.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.word_hashes import blocks, hash_words
from clickmart.sources.tables import read_input

BUCKETS = 1 << 14  # hashed words, and after them hashed metadata
BINS = 16
RANK = 8
FEWEST = 5
BATCH = 64  # examples per step of descent

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[65:91] = _LETTERS[97:123] = _LETTERS[128:] = True
_KINDS = {  # of bytes; each gives the statistic "share of the text's bytes"
    "letters": _LETTERS,
    "capitals": np.isin(np.arange(256), range(65, 91)),
    "digits": np.isin(np.arange(256), range(48, 58)),
    "line ends": np.arange(256) == 10,
    "stops and commas": np.isin(np.arange(256), [33, 44, 46, 63]),
    "other signs": ~_LETTERS & (np.arange(256) > 32) & ~np.isin(np.arange(256), [*range(48, 58), 33, 44, 46, 63]),
}
STATISTICS = [*_KINDS, "length", "word length", "distinct words", "most common word", "words that begin with a capital"]
FEATURES = BUCKETS * 2 + BINS * len(STATISTICS)


def _bins(shares: np.ndarray) -> np.ndarray:
    """Bins of shares from 0 to 1, finer near 0, where most of them lie."""
    return np.minimum(np.sqrt(np.clip(shares, 0, 1)) * BINS, BINS - 1).astype(np.int64)


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(document, word, value, statistics)`` of the texts of a block: one entry for each
    distinct word of a document, by document, and a row of features for each document."""
    n = len(offsets) - 1
    starts, ends, hashes = hash_words(data, lower=True)
    doc = np.searchsorted(offsets, starts, side="right") - 1
    cells, counts = np.unique(doc * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    of, word = np.divmod(cells, BUCKETS)
    value = np.log1p(counts)
    value /= np.sqrt(np.bincount(of, value**2, n))[of]

    size = np.diff(offsets) - 1  # without the space that ends a text
    words = np.bincount(doc, minlength=n)
    most = np.zeros(n)
    np.maximum.at(most, of, counts)
    some = np.maximum(words, 1)
    columns = [_bins(np.add.reduceat(kind[data], offsets[:-1], dtype=np.int64) / np.maximum(size, 1)) for kind in _KINDS.values()]
    columns += [
        np.minimum(np.log2(size + 1), BINS - 1).astype(np.int64),
        np.minimum(np.bincount(doc, ends - starts, n) / some, BINS - 1).astype(np.int64),
        _bins(np.bincount(of, minlength=n) / some),
        _bins(most / some),
        _bins(np.bincount(doc, _KINDS["capitals"][data[starts]], n) / some),
    ]
    first = BUCKETS * 2 + BINS * np.arange(len(STATISTICS))
    return of, word, value, np.column_stack(columns) + first


@dataclass
class Machine:
    """``bias``, a weight and a vector for every feature."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def sums(self, doc: np.ndarray, feature: np.ndarray, value: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Raw scores of ``n`` documents and their vector sums. ``doc`` rises."""
        scaled = self.vectors[feature] * value[:, None]
        at = np.flatnonzero(np.diff(doc, prepend=-1))
        total, squares = np.zeros((n, RANK)), np.zeros(n)
        if len(at):
            total[doc[at]] = np.add.reduceat(scaled, at)
            squares[doc[at]] = np.add.reduceat((scaled**2).sum(axis=1), at)
        linear = np.bincount(doc, self.weights[feature] * value, n)
        return self.bias + linear + 0.5 * ((total**2).sum(axis=1) - squares), total


def _join(doc: np.ndarray, word: np.ndarray, value: np.ndarray, dense: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words and the other features of each document in one list, by document."""
    n, width = dense.shape
    docs = np.concatenate((doc, np.repeat(np.arange(n), width)))
    order = np.argsort(docs, kind="stable")
    values = np.concatenate((value, np.full(n * width, 1 / np.sqrt(width))))
    return docs[order], np.concatenate((word, dense.ravel()))[order], values[order]


def fit_machine(examples: list[tuple[np.ndarray, np.ndarray, float]], steps: int = 800, rate: float = 0.05, decay: float = 1e-4) -> Machine:
    """A machine for examples ``(features, values, label)`` by gradient descent on the
    logistic loss, with a step size of its own for each feature. Features of fewer than
    FEWEST examples count for nothing: they would let it learn single texts by heart.
    Without examples of both labels every text scores the share of label 1, or one half."""
    labels = np.array([e[2] for e in examples])
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    draw = np.random.default_rng(0)
    machine = Machine(float(np.log(share / (1 - share))), np.zeros(FEATURES), draw.normal(0, 0.05, (FEATURES, RANK)))
    if len(set(labels.tolist())) < 2:
        machine.vectors[:] = 0
        return machine
    known = np.bincount(np.concatenate([f for f, _, _ in examples]), minlength=FEATURES) >= FEWEST
    machine.vectors[~known] = 0
    examples = [(f[known[f]], v[known[f]], y) for f, v, y in examples]
    seen = np.full(FEATURES, 1e-6), np.full((FEATURES, RANK), 1e-6)
    for _ in range(-(-steps * BATCH // len(examples))):
        order = draw.permutation(len(examples))
        for at in range(0, len(order), BATCH):
            part = [examples[k] for k in order[at : at + BATCH]]
            doc = np.repeat(np.arange(len(part)), [len(e[0]) for e in part])
            feature, value = (np.concatenate([e[k] for e in part]) for k in (0, 1))
            raw, total = machine.sums(doc, feature, value, len(part))
            error = (1 / (1 + np.exp(-raw)) - np.array([e[2] for e in part]))[doc] * value
            own, index = np.unique(feature, return_inverse=True)
            slope = np.bincount(index, error, len(own)) + decay * machine.weights[own]
            turn = np.zeros((len(own), RANK))
            np.add.at(turn, index, error[:, None] * (total[doc] - machine.vectors[feature] * value[:, None]))
            turn += decay * machine.vectors[own]
            for what, change, memory in ((machine.weights, slope, seen[0]), (machine.vectors, turn, seen[1])):
                memory[own] += change**2
                what[own] -= rate * change / np.sqrt(memory[own])
    return machine


def _inputs(docs: DataFrame, metadata: tuple[Column, ...], id_col: str, text_col: str) -> DataFrame:
    """``text, meta, id``: the metadata as features. Null is a value like others."""
    hashed = [F.pmod(F.xxhash64(F.lit(k), m.cast("string")), F.lit(BUCKETS)) + BUCKETS for k, m in enumerate(metadata)]
    return docs.select(F.col(text_col).alias("text"), F.array(*hashed).cast("array<long>").alias("meta"), F.col(id_col).cast("long").alias("id"))


def _read(batch: pa.RecordBatch):
    """``(first row, documents, features, values, number of documents)`` by block of a batch
    whose first columns are text and metadata features."""
    meta = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    for first, data, offsets in blocks(batch.column(0)):
        *words, statistics = text_features(data, offsets)
        n = len(offsets) - 1
        yield first, *_join(*words, np.column_stack((statistics, meta[first : first + n])).astype(np.int64)), n


def train(
    docs: DataFrame, labels: DataFrame, label_col: str, metadata: tuple[Column, ...] = (), most_rows: int = 10_000, id_col: str = "doc_id", text_col: str = "text"
) -> Machine:
    """Learn from ``label_col`` (0 or 1) of ``labels``, joined to ``docs`` by id.

    Of more than ``most_rows`` labelled rows, those with the smallest hash of their id are
    taken. Only their features reach the driver. Null ids and labels are left out.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
    known = known.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
    sample = known.orderBy(F.xxhash64("id"), "id", "label").limit(most_rows)
    rows = _inputs(docs, metadata, id_col, text_col).join(F.broadcast(sample), "id").select("text", "meta", "id", "label")

    def describe(batches):
        for batch in batches:
            for first, doc, feature, value, n in _read(batch):
                cuts = np.searchsorted(doc, np.arange(n + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(x)) for x in (feature.astype(np.int32), value.astype(np.float32))]
                yield pa.RecordBatch.from_arrays([batch.column(k).slice(first, n) for k in (2, 3)] + lists, names=["id", "label", "features", "values"])

    found = rows.mapInArrow(describe, "id long, label double, features array<int>, values array<float>").toArrow().sort_by([("id", "ascending"), ("label", "ascending")])
    columns = [found.column(k).combine_chunks() for k in ("features", "values", "label")]
    return fit_machine([(f.values.to_numpy(), v.values.to_numpy(), y.as_py()) for f, v, y in zip(*columns, strict=True)])


def score_quality(docs: DataFrame, machine: Machine, metadata: tuple[Column, ...] = (), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``score``, the chance of label 1.

    ``metadata`` are the expressions that the machine was trained with. A null text counts
    as empty and is scored by its statistics and metadata. Other columns play no part.
    """
    def score(batches):
        for batch in batches:
            for first, doc, feature, value, n in _read(batch):
                raw, _ = machine.sums(doc, feature, value, n)
                yield pa.RecordBatch.from_arrays([batch.column(2).slice(first, n), pa.array(1 / (1 + np.exp(-raw)))], names=["doc_id", "score"])

    return _inputs(docs, metadata, id_col, text_col).mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents, by id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    docs, labels = (read_input(spark, data_dir, name) for name in ("documents", "labels"))
    length = F.floor(F.log2(F.greatest("n_chars", F.lit(0)) + 1))
    machine = train(docs, labels.where(~held_out(F.col("doc_id"))), "quality", (length,))
    scored = score_quality(docs, machine, (length,))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
