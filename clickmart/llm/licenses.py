"""Find licence notices in texts through a positional index of rare words.

Each notice of a catalogue is indexed, with positions, by those words of its mandatory key
phrase that are rarest in the corpus. A text looks up its words there. A hit says where the
notice would begin. The place counts only if the key phrase stands there word for word, so
it doesn't matter which of its words led there. The notice's other words are compared at
their relative positions, and most of their weight must agree: a slightly changed notice is
still found. Words that the ends of the text cut off are left out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.phrases import count_words, per_document, places, with_anchors
from clickmart.sources.tables import ensure_checkpoint_dir, read_input

LOOKUP_WORDS = 3  # of each notice's key phrase
LEAST_AGREEMENT = 0.6  # weighted share of a notice's words that must stand at their places

# Label, notice, its mandatory key phrase. Notices that are their own key must stand whole.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Public licences by the passages that tell them apart, as they stand in files.
NOTICES = [
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software"
        " to deal in the software without restriction",
        "permission is hereby granted free of charge",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above"
        " copyright notice and this permission notice appear in all copies",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        "redistribution and use in source and binary forms",
    ),
    (
        "bsd-2",
        "in the documentation and or other materials provided with the distribution this software is provided by the copyright holders and contributors as is",
        "materials provided with the distribution this software is provided",
    ),
    (
        "bsd-3",
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software"
        " without specific prior written permission",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "apache-2",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        "licensed under the apache license version 2 0",
    ),
    ("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    (
        "gpl-2",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2"
        " of the license or at your option any later version",
        "gnu general public license as published by the free software foundation either version 2",
    ),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    (
        "gpl-3",
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3"
        " of the license or at your option any later version",
        "gnu general public license as published by the free software foundation either version 3",
    ),
    ("agpl-3", "gnu affero general public license", "gnu affero general public license"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    (
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file",
        "terms of the mozilla public license v 2 0",
    ),
    (
        "zlib",
        "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from"
        " the use of this software",
        "in no event will the authors be held liable for any damages arising from the use of this software",
    ),
    ("boost", "boost software license version 1 0", "boost software license version 1 0"),
    ("cc-by", "creative commons attribution 4 0 international", "creative commons attribution 4 0 international"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc0", "cc0 1 0 universal", "cc0 1 0 universal"),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or distribute this software",
        "free and unencumbered software released into the public domain",
    ),
]


def catalogue(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """``phrase`` (number), ``label``, ``words``, ``weights``, ``key_at``, ``key_words``, ``exact``.

    A word weighs the more, the fewer notices have it. So what a notice asks of a text
    depends on the catalogue alone, not on the texts scanned with it."""
    entries = [(a, b, b, True) for a, b in phrases] + [(*x, False) for x in notices]
    having = Counter(word for _, notice, _, _ in entries for word in set(notice.split()))
    rows = []
    for label, notice, key, exact in entries:
        words, key = notice.split(), key.split()
        at = next(k for k in range(len(words)) if words[k : k + len(key)] == key)
        weights = [math.log(1 + len(entries) / having[w]) for w in words]
        rows.append((len(rows), label, words, weights, at, len(key), exact))
    return spark.createDataFrame(rows, "phrase int, label string, words array<string>, weights array<double>, key_at int, key_words int, exact boolean")


def find_licenses(docs: DataFrame, notices: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_hash``, ``n_words``, ``places`` (array of
    ``start, label, exact, score``, by start; score is the agreement with the notice).

    Null and empty texts have no words and no places.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    notices = catalogue(docs.sparkSession) if notices is None else notices
    longest = notices.agg(F.max(F.size("words"))).first()[0]
    counts = count_words(docs, text_col, notices).checkpoint()
    anchored = with_anchors(notices, counts, LOOKUP_WORDS)
    hits = places(docs, id_col, text_col, anchored, longest)

    # Weights of the words that agree and of all within the text. The places before it are empty.
    place = F.zip_with(F.sequence(F.lit(0), F.size("words") - 1), "weights", lambda k, w: F.struct(k.alias("at"), w.alias("weight")))

    def share(counts: Callable[[Column, Column], Column]) -> Column:
        def add(total: Column, p: Column) -> Column:
            return total + F.when(counts(F.get("found", p["at"]), F.get("words", p["at"])), p["weight"]).otherwise(0.0)

        return F.aggregate(place, F.lit(0.0), add)

    def key(words: str) -> Column:
        return F.slice(words, F.col("key_at") + 1, F.col("key_words"))

    hits = hits.where(F.col("phrase").isNull() | (key("found") == key("words")))
    hits = hits.withColumn("score", F.when(F.col("phrase").isNotNull(), share(lambda found, word: found == word) / share(lambda found, _: found != "")))
    hits = hits.where(F.col("phrase").isNull() | (F.col("score") >= LEAST_AGREEMENT))
    place = F.when(F.col("phrase").isNotNull(), F.struct(F.greatest("start", F.lit(0)).alias("start"), "label", "exact", "score"))
    return per_document(hits, F.array_sort(F.collect_set(place)).alias("places"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, and where the exact phrases stand."""
    found = find_licenses(read_input(spark, data_dir, "documents"))
    base = F.filter("places", lambda p: p["exact"])

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")

    starts = F.transform(base, lambda p: p["start"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"),
        labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"),
    )
