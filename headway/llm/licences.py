"""Licence scans by a positional index of rare words.

Licence notices are short templates around a key phrase.  Corpus statistics tell which words of each
phrase are rarest; the index holds these words with their places in the
phrases.  A text's occurrences of indexed words, shifted by those places, give the starts at which a
phrase could stand; starts on which all its rare words agree are
intersected, then verified word by word.  Where a key phrase stands whole, the rest of its notice is
looked for around it: words may be changed, left out or put in, and the text may begin or end within the notice.

Everything is a column expression on the words of one text: no rows are exchanged but for the
small table of word frequencies.  Null and empty texts have no words and no labels.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.inputs import read

# Phrases whose places are counted, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Notices by label: words in their order, and the key phrase that must stand in them word for word.
NOTICES = {
    "agpl": ("you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation", "gnu affero general public license"),
    "apache": ("licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    "cc-by-nc": ("licensed under cc by nc 4 0", "cc by nc"),
    "cc-by-sa": ("licensed under cc by sa 4 0", "cc by sa"),
    "gpl": ("you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge"),
    "mpl": ("this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
}
RARE_WORDS = 2
MIN_MATCHED = 0.8


def words(text: Column) -> Column:
    """Lower-case ASCII letters and digits and all characters beyond ASCII, in runs."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")


def word_rarity(texts: DataFrame) -> dict[str, float]:
    """Inverse document frequency of each word that the templates use; ``texts`` has a column words."""
    vocabulary = sorted({w for phrase in [*PHRASES, *(n for n, _ in NOTICES.values())] for w in phrase.split()})
    known = F.array(*map(F.lit, vocabulary))
    has = [F.count_if(F.array_contains("known", w)).alias(f"w{i}") for i, w in enumerate(vocabulary)]
    counts = texts.select(F.array_intersect("words", known).alias("known")).agg(F.count("*").alias("n"), *has).first()
    return {w: math.log((counts["n"] + 1) / (counts[f"w{i}"] + 1)) for i, w in enumerate(vocabulary)}


def _rarest(phrase: list[str], rarity: dict[str, float]) -> list[str]:
    return sorted({w for w in phrase if phrase.count(w) == 1}, key=lambda w: (-rarity[w], w))[:RARE_WORDS]


def _phrase_places(all_words: Column, hits: Column, phrase: list[str], rarity: dict[str, float]) -> Column:
    """Starts of a phrase whose words all stand in a row."""
    starts = None
    for w in _rarest(phrase, rarity):
        own = F.transform(F.filter(hits, lambda h: h["w"] == w), lambda h: h["i"] - phrase.index(w))
        starts = own if starts is None else F.array_intersect(starts, own)
    return F.filter(starts, lambda s: (s >= 0) & (F.slice(all_words, F.greatest(s, F.lit(0)) + 1, len(phrase)) == F.array(*map(F.lit, phrase))))


def _notice_score(all_words: Column, hits: Column, notice: list[str], key: list[str], rarity: dict[str, float]) -> Column:
    """Best share of a notice's words found around one place of its key phrase.

    A word counts if it stands at most as far from its place as words of the notice may be missing.
    """
    at = next(j for j in range(len(notice)) if notice[j : j + len(key)] == key)
    shift = math.floor(len(notice) * (1 - MIN_MATCHED) + 1e-9)

    def near(place: Column, word: str) -> Column:
        first, end = F.greatest(place - shift, F.lit(0)), F.greatest(place + shift + 1, F.lit(0))
        return F.array_contains(F.slice(all_words, first + 1, end - first), word).cast("int")

    def share(key_place: Column) -> Column:
        others = [near(key_place + (i - at), w) for i, w in enumerate(notice) if not at <= i < at + len(key)]
        return sum(others, F.lit(len(key))) / len(notice)

    return F.array_max(F.transform(_phrase_places(all_words, hits, key, rarity), share))


def licences(texts: DataFrame, rarity: dict[str, float]) -> DataFrame:
    """Add n_words, n_base, first_word, last_word, base_labels, labels and score to rows with a column words."""
    phrases = {p: p.split() for p in PHRASES}
    notices = {k: n.split() for k, (n, _) in NOTICES.items()}
    rare = {w for p in [*PHRASES, *(key for _, key in NOTICES.values())] for w in _rarest(p.split(), rarity)}
    indexed = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("w"), i.alias("i"))), lambda h: h["w"].isin(sorted(rare)))
    some = F.arrays_overlap("words", F.array(*map(F.lit, sorted(rare))))
    nothing = F.array().cast("array<struct<w:string,i:int>>")
    hit = texts.withColumn("hits", F.when(some, indexed).otherwise(nothing))

    found_at = {f"p{i}": _phrase_places(F.col("words"), F.col("hits"), t, rarity) for i, t in enumerate(phrases.values())}
    scores = {f"n{i}": _notice_score(F.col("words"), F.col("hits"), t, NOTICES[k][1].split(), rarity) for i, (k, t) in enumerate(notices.items())}
    found = hit.withColumns({k: F.when(F.size("hits") > 0, v) for k, v in (found_at | scores).items()})

    none = F.array().cast("array<int>")
    places = F.flatten(F.array(*[F.coalesce(f"p{i}", none) for i in range(len(phrases))]))
    base = F.array(*[F.when(F.size(f"p{i}") > 0, F.lit(PHRASES[p])) for i, p in enumerate(phrases)])
    more = F.array(*[F.when(F.col(f"n{i}") >= MIN_MATCHED, F.lit(k)) for i, k in enumerate(notices)])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(F.array_compact(labels))), ",")
    best = F.greatest(*[F.coalesce(f"n{i}", F.lit(0.0)) for i in range(len(notices))])
    return found.withColumn("places", places).select(
        *[c for c in texts.columns if c != "words"],
        F.size("words").cast("long").alias("n_words"), F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, more)).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(best).alias("score"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    texts = read(spark, folder, "documents").select("doc_id", words(F.col("text")).alias("words"))
    return licences(texts, word_rarity(texts))
