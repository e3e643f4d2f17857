"""Find license notices in texts: exact phrases, and passages that hold nearly all words of a known notice.

The second part is a set-similarity join between blocks of text and notices. Texts are cut into
overlapping blocks, so that every passage as long as the longest notice lies whole in one. Only words of
the notices matter; they are ordered by how often the corpus uses them, rarest first. A block that shares
enough words with a notice must share one of the notice's rarest, its prefix, so all others drop out
after one look. The rest are joined with the notices on prefix words and compared only if their numbers
of words, and the places of the common word in both orders, still allow enough common words. These
filters never lose a match. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import stored
from sluice.sources.tables import read_table

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Opening or telling sentences of common licenses, by label.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("artistic-2.0", "This package is licensed under the Artistic License 2.0"),
    ("boost-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License"),
    ("cc0", "The person who associated a work with this deed has dedicated the work to the public domain by waiving all of his or her rights"),
    ("epl-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("gfdl", "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License"),
    ("gpl", "it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)


def normalised(text: Column) -> Column:
    """The text's words in lower case with one space between them; a null text has none. Words are runs of
    letters, digits and all characters beyond ASCII."""
    return F.btrim(F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]++", " "))


@dataclass(frozen=True)
class Notice:
    """A notice's distinct ``words``, rarest first, and how many of them a block must hold."""

    label: str
    words: list[str]
    needed: int

    @property
    def prefix(self) -> list[str]:
        return self.words[: len(self.words) - self.needed + 1]


def _texts(notices: tuple[tuple[str, str], ...]) -> list[tuple[str, list[str]]]:
    """Label and words of each notice."""
    return [(label, "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text.lower()).split()) for label, text in notices]


def order_notices(words: DataFrame, notices: tuple[tuple[str, str], ...], containment: float) -> tuple[list[str], list[Notice]]:
    """All words of the notices, rarest first by how often they occur in the texts of ``words`` (column
    ``words``), and the notices in that order."""
    texts = _texts(notices)
    known = {w for _, own in texts for w in own}
    counts = words.select(F.explode(F.split("words", " ")).alias("word")).where(F.col("word").isin(list(known))).groupBy("word").count()
    times = {r.word: r["count"] for r in counts.collect()}  # at most one row for each word of the notices
    by_rarity = sorted(known, key=lambda w: (times.get(w, 0), w))
    rank = {w: i for i, w in enumerate(by_rarity)}
    return by_rarity, [Notice(label, sorted(set(own), key=rank.get), ceil(containment * len(set(own)) - 1e-9)) for label, own in texts]


def _places(phrase: str) -> Column:
    """The word numbers at which ``phrase`` begins in the normalised text ``words``, split in ``each``."""

    def begins(i: Column) -> Column:
        found = F.lit(True)
        for k, word in enumerate(phrase.split()):
            found = found & (F.get("each", i + k) == word)
        return F.coalesce(found, F.lit(False))

    here = F.contains(F.concat(F.lit(" "), F.col("words"), F.lit(" ")), F.lit(f" {phrase} "))
    return F.when(here, F.filter(F.sequence(F.lit(0), F.size("each") - 1), begins)).otherwise(F.array().cast("array<int>"))


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: tuple[tuple[str, str], ...] = NOTICES,
    containment: float = 0.9,
) -> DataFrame:
    """Find the ``phrases`` and ``notices`` in every row of ``docs`` (columns ``doc_id`` and ``text``; others
    are left out).

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a phrase stands), ``first_word`` and
    ``last_word`` (the first and last of them, in words from 0), ``base_labels`` (those of the phrases found),
    ``labels`` (with those of notices of which a block holds at least the share ``containment`` of words), and
    ``score``: that share for the best notice, 1 for a phrase, 0 for neither. Labels are sorted and joined by
    commas.

    Null and empty texts have no words and no labels. Repeated rows are scanned alike. An empty table gives no
    rows. Of notices that share their words, all labels are given.
    """
    words = docs.select(F.col("doc_id").cast("long"), normalised(F.col("text")).alias("words"))
    by_rarity, ordered = order_notices(words, notices, containment)
    length = max((len(own) for _, own in _texts(notices)), default=1)
    prefix = F.array(*map(F.lit, {w: 0 for n in ordered for w in n.prefix})).cast("array<string>")
    vocabulary = F.array(*map(F.lit, by_rarity)).cast("array<string>")

    # Words are split in a step of their own, since what stands inside a lambda is worked out for each element.
    split = words.select("doc_id", "words", F.split("words", " ").alias("each"))
    starts = F.sequence(F.lit(1), F.size("each"), F.lit(length))
    blocks = F.filter(F.transform(starts, lambda i: F.slice("each", i, F.lit(2 * length))), lambda b: F.arrays_overlap(b, prefix))
    placed = split.select(
        "doc_id",
        F.when(F.col("words") == "", 0).otherwise(F.size("each")).cast("long").alias("n_words"),
        F.array(*map(_places, phrases)).cast("array<array<int>>").alias("by_phrase"),
        F.when(F.arrays_overlap("each", prefix), F.transform(blocks, lambda b: F.array_intersect(vocabulary, b))).alias("blocks"),
    )
    labels = F.array(*map(F.lit, phrases.values())).cast("array<string>")
    scanned = stored(placed.select(
        "doc_id", "n_words",
        F.monotonically_increasing_id().alias("row"),
        F.flatten("by_phrase").alias("places"),
        F.filter(labels, lambda _, i: F.size(F.get("by_phrase", i)) > 0).alias("found"),
        F.array_distinct("blocks").alias("blocks"),
    ), "license-blocks")

    similar = _join(scanned.select("row", F.explode("blocks").alias("block")), ordered)
    best = similar.groupBy("row").agg(F.collect_set("label").alias("similar"), F.max("share").alias("share")).withColumnRenamed("row", "similar_row")
    merged = scanned.join(best, F.col("row") == F.col("similar_row"), "left")
    every = F.concat("found", F.coalesce("similar", F.array().cast("array<string>")))
    return merged.select(
        "doc_id", "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("found")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(every)), ",").alias("labels"),
        F.when(F.size("found") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def _join(blocks: DataFrame, notices: list[Notice]) -> DataFrame:
    """``row``, ``label`` and ``share`` of all notices that each ``block`` (words, rarest first) holds in the
    needed part. A pair is compared at its rarest common word only, so it comes once."""
    entries = [
        F.struct(F.lit(w).alias("word"), F.lit(i).alias("place"), F.lit(n.label).alias("label"), F.lit(n.needed).alias("needed"), F.array(*map(F.lit, n.words)).alias("notice"))
        for n in notices for i, w in enumerate(n.prefix)
    ]
    if not entries:
        return blocks.select("row", F.lit("").alias("label"), F.lit(0.0).alias("share")).limit(0)
    index = blocks.sparkSession.range(1).select(F.inline(F.array(*entries)))
    words = blocks.select("row", "block", F.posexplode("block").alias("at", "word"))
    # The index has one row for each prefix word of the given notices.
    pairs = words.join(F.broadcast(index), "word")
    left = F.least(F.size("notice") - F.col("place"), F.size("block") - F.col("at"))
    pairs = pairs.where((F.size("block") >= F.col("needed")) & (left >= F.col("needed")))
    common = F.array_intersect("block", "notice")
    checked = pairs.select("row", "label", "word", "needed", F.size("notice").alias("size"), common.alias("common"))
    checked = checked.where((F.size("common") >= F.col("needed")) & (F.get("common", F.lit(0)) == F.col("word")))
    return checked.select("row", "label", (F.size("common") / F.col("size")).alias("share"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all ``documents``."""
    return scan_licenses(read_table(spark, folder, "documents"))
