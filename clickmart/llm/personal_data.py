"""Find personal data by weak supervision: several weak labelers and no labelled rows.

Patterns propose spans. For each span three labelers vote yes, no or nothing: a strict
pattern with its checks, a gazetteer (known top-level domains, calling codes, card
issuers, reserved networks), and the words around. Expectation-maximisation over the
counts of vote patterns estimates how reliable each labeler is, and with that how
likely each span is real. These likelihoods train the span classifier, a naive Bayes
model over the votes and the span's shape. It decides on spans that the strict
patterns don't settle; those they accept always stay.

Only counts by pattern and by feature value leave the cluster, a few hundred rows.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.sources.tables import ensure_checkpoint_dir, read_input

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("strict", "gazetteer", "context")

# Possessive quantifiers and look-behinds keep long runs of letters or digits linear, and
# repeated groups from taking a stack frame for each round.
# \G lets a match begin where the last one ended, within a run.
_MAIL = r"A-Za-z0-9._%+-"
STRICT = {
    "email": rf"(?:\G|(?<![{_MAIL}]))[{_MAIL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9](?:[ ().-]*+[0-9]){8,14}+(?![ ().-]*+[0-9])",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{1,64}+ ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}+(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}+)++",
    "phone": r"(?<![0-9+.-])(?<!\+[0-9]{1,3} )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}
GAZETTEER = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|169\.254\.|172\.(?:1[6-9]|2[0-9]|3[01])\.|22[4-9]|2[3-5][0-9])",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+(?:1|33|34|39|44|49)|\(?[2-9])",
}
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach|address)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|client|login)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|pay)\b",
    "phone": r"(?i)\b(?:call|phone|tel|mobile|cell|fax|contact|reach)\b",
}
AGAINST = r"(?i)\b(?:version|release|isbn|serial|order|invoice|article|section|no)\b[ .:#]*$"

_SPAN = "struct<kind:int,start:int,end:int,value:string,before:string>"


def _spans(text: Column, kind: int, pattern: str) -> Column:
    """All matches from left to right, with code point positions and the text before.

    The pieces between the matches come from splitting by the same pattern, and their
    lengths add up to the positions."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast(f"array<{_SPAN}>")

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        before = F.right(pair["gap"], F.lit(30))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"), before.alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _luhn(digits: Column) -> Column:
    """Whether the digits' check sum holds: from the right, every second digit doubled."""
    n = F.length(digits)

    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, n - k, F.lit(1)).cast("int")
        double = digit * 2 - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(k % 2 == 1, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})?(?:\.|$)){4}$")
    if kind == "card":
        return _luhn(F.regexp_replace(value, "[^0-9]", ""))
    return F.lit(True)


def _votes(kind: str, strict: bool, span: Column) -> Column:
    """The span with each labeler's vote: 1 yes, -1 no, 0 none."""
    known = F.when(F.regexp_replace(span["value"], r"[)\]]$", "").rlike(GAZETTEER[kind]), 1).otherwise(-1)
    around = F.when(span["before"].rlike(AGAINST), -1).when(span["before"].rlike(CONTEXT[kind]), 1).otherwise(0)
    size = F.least(F.floor((span["end"] - span["start"]) / 4), F.lit(9)).cast("int")
    return F.struct(
        span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"),
        F.lit(1 if strict else 0).alias("strict"), known.alias("gazetteer"), around.alias("context"), size.alias("size"),
    )


def _candidates(text: Column) -> Column:
    """Strict spans that pass their checks, and loose ones that touch none of their kind."""
    every = []
    for number, kind in enumerate(KINDS):
        strict = F.filter(_spans(text, number, STRICT[kind]), lambda s: _valid(kind, s["value"]))
        every.append(F.transform(strict, lambda s: _votes(kind, True, s)))
        if kind in LOOSE:
            every.append(F.transform(_spans(text, number, LOOSE[kind]), lambda s: _votes(kind, False, s)))
    return F.concat(*every)


def reliabilities(patterns: list[tuple[tuple, int]], rounds: int = 50) -> dict[tuple, float]:
    """How likely a span with given votes is real, by expectation-maximisation.

    ``patterns``: ``((kind, *votes), spans)``. Each labeler has a chance for each vote on
    real and on other spans, shared by all kinds; each kind has its own share of real
    spans. No vote says nothing. It starts from labelers being right rather than wrong;
    pseudo-counts keep chances above 0.
    """
    real = {p: 0.5 + 0.4 * sum(p[1:]) / max(1, len(p) - 1) for p, _ in patterns}
    for _ in range(rounds):
        share, votes, sums = (defaultdict(lambda least=least: [least, least]) for least in (1.0, 1.0, 2.0))
        for p, n in patterns:
            for side, chance in enumerate((1 - real[p], real[p])):
                share[p[0]][side] += n * chance
                for labeler, vote in enumerate(p[1:]):
                    if vote:
                        votes[labeler, vote][side] += n * chance
                        sums[labeler][side] += n * chance
        for p, _ in patterns:
            odds = math.log(share[p[0]][1] / share[p[0]][0])
            for x in enumerate(p[1:]):
                if x[1]:
                    odds += math.log(votes[x][1] / sums[x[0]][1]) - math.log(votes[x][0] / sums[x[0]][0])
            real[p] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return real


def _lookup(values: dict[str, float], key: Column) -> Column:
    """A value of a small table, 0 where it has none."""
    if not values:
        return F.lit(0.0)
    table = F.create_map(*[F.lit(x) for pair in sorted(values.items()) for x in pair])
    return F.coalesce(F.try_element_at(table, key), F.lit(0.0))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans``, an array of ``start, kind,
    end, strict, score`` by start and kind. ``kind`` is an index into KINDS, positions are
    code points, ``strict`` marks spans found by a strict pattern, and ``score`` is the
    classifier's. Null and empty texts have no spans.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), _candidates(text).alias("spans")).checkpoint()

    spans = rows.select(F.inline("spans"))
    counted = spans.groupBy("kind", *LABELERS).count().collect()  # 4 kinds, 3 labelers: 108 rows at most
    real = reliabilities([((r["kind"], *(r[x] for x in LABELERS)), r["count"]) for r in counted])

    # The classifier: how much likelier each feature value is among real spans.
    chance = _lookup({_key(p): v for p, v in real.items()}, F.concat_ws("/", "kind", *LABELERS))
    features = spans.withColumn("chance", chance).select("chance", F.explode(F.array_compact(F.array(*_features(spans)))).alias("feature"))
    sums = features.groupBy("feature").agg(F.sum("chance").alias("yes"), F.sum(1 - F.col("chance")).alias("no")).collect()
    yes, no = (sum(r[side] for r in sums) / max(1, len(LABELERS) + 1) + 2 for side in ("yes", "no"))
    weights = {r.feature: math.log((r.yes + 1) / yes) - math.log((r.no + 1) / no) for r in sums}
    prior = math.log(yes / no)

    def scored(span: Column) -> Column:
        odds = reduce(Column.__add__, [_lookup(weights, f) for f in _features(span)], F.lit(prior))
        return F.struct(*[span[x].alias(x) for x in ("start", "kind", "end")], (span["strict"] == 1).alias("strict"), (1 / (1 + F.exp(-odds))).alias("score"))

    kept = F.filter(F.transform("spans", scored), lambda s: s["strict"] | (s["score"] >= 0.5))
    return rows.select("doc_id", F.array_sort(kept).alias("spans"))


def _key(votes: tuple) -> str:
    return "/".join(map(str, votes))


def _features(span) -> list[Column]:
    """A span's features as ``kind:name:value`` strings: its size and the votes (null: none)."""
    size, *votes = [F.concat_ws(":", span["kind"], F.lit(x), span[x]) for x in ("size", *LABELERS)]
    return [size, *[F.when(span[x] != 0, v) for x, v in zip(LABELERS, votes, strict=True)]]


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and where the spans are."""
    found = find_personal_data(read_input(spark, data_dir, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    counts = [F.size(F.filter(strict, lambda s: s["kind"] == k)).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(strict), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
