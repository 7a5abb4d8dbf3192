"""Licence notices in documents.

Fixed phrases are found where their words stand consecutively. Notices that are
worded more freely are found by an exact set-similarity join of text blocks with
licence templates: a run of words, as long as a template, matches when it holds a
given share of the template's distinct words and all of its telling ones, such as
the licence's name. Runs cross line breaks. Blocks are overlapping stretches of
text, so that every run lies in one. The words of the templates are ordered by how
many blocks hold them, rarest first. A matching block must hold one of the few
rarest words of the template (prefix filter), enough template words (length
filter), and enough of them on either side of the shared word (positional filter);
the runs of the pairs that are left are compared one by one.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, row_key

# Phrase and label.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Label, wording and telling words of notices; words in lower case, without punctuation.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0", "apache"),
    ("apache", "you may not use this file except in compliance with the license", "file compliance"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution forms"),
    ("bsd", "released under the bsd license", "bsd license"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license", "commons attribution"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc nc"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license", "commons noncommercial"),
    ("gpl", "licensed under the gnu general public license version 3", "gnu public"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license", "gnu public"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "fee granted"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "granted charge"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla"),
]
CONTAINMENT = 0.8
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _spaced(text: Column) -> Column:
    """The lower-case words of a text, each led by one space."""
    words = F.btrim(F.regexp_replace(F.translate(text, ascii_uppercase, ascii_lowercase), _NO_WORD, " "), F.lit(" "))
    return F.when(words == "", "").otherwise(F.concat(F.lit(" "), words))


def _count(spaced: Column) -> Column:
    return F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))


def phrase_places(docs: DataFrame, phrases: dict[str, str]) -> DataFrame:
    """Row keys, ``doc_id``, word count, and number, first and last place and labels of the phrases."""
    d = docs.select(*row_key(), "doc_id", _spaced(F.coalesce("text", F.lit(""))).alias("words"))
    parts = {f"_p{i}": F.split("words", rf" {p}(?= |\z)") for i, p in enumerate(phrases)}
    d = d.withColumns(parts).withColumn("n_words", _count(F.col("words")).cast("long"))
    hit = {c: F.size(c) > 1 for c in parts}
    first = [F.when(hit[c], _count(F.element_at(c, 1))) for c in parts]
    last = [F.when(hit[c], F.col("n_words") - _count(F.element_at(c, -1)) - len(p.split()))
            for c, p in zip(parts, phrases)]
    labels = F.array_compact(F.array(*[F.when(hit[c], label) for c, label in zip(parts, phrases.values())]))
    return d.select("_row_id", "_row_hash", "doc_id", "n_words",
                    sum((F.size(c) - 1 for c in parts), F.lit(0)).cast("long").alias("n_base"),
                    F.array_min(F.array(*first)).cast("long").alias("first_word"),
                    F.array_max(F.array(*last)).cast("long").alias("last_word"), labels.alias("base"))


def template_matches(docs: DataFrame, templates: list[tuple[str, str, str]], containment: float) -> DataFrame:
    """Row keys, label and containment of templates and blocks where a run of words meets ``containment``.

    Templates are a short list of the caller's. Only texts with a telling word are cut into blocks.
    """
    spark = docs.sparkSession
    known = sorted({w for _, text, _ in templates for w in text.split()})
    step = max(len(text.split()) for _, text, _ in templates)
    telling = "|".join(sorted({words.split()[0] for *_, words in templates}))
    texts = docs.select(*row_key(), _spaced(F.col("text")).alias("words")).where(F.col("words").rlike(rf" (?:{telling})(?: |\z)"))
    texts = texts.withColumn("words", F.split(F.substring("words", F.lit(2), F.length("words")), " "))
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(step))
    blocks = texts.select("_row_id", "_row_hash", F.explode(F.transform(starts, lambda i: F.slice("words", i, 2 * step))).alias("words"))
    in_order = lambda words: F.array_intersect(F.array(*map(F.lit, words)), "words")
    blocks_of = {r["word"]: r["n"] for r in blocks.select(F.explode(in_order(known)).alias("word"))
                 .groupBy("word").agg(F.count("word").alias("n")).collect()}  # as many rows as the templates have words
    known.sort(key=lambda w: (blocks_of.get(w, 0), w))

    index = []
    for label, text, telling in templates:
        words = sorted(set(text.split()), key=known.index)
        need = math.ceil(containment * len(words) - 1e-9)
        index += [(word, i, label, words, telling.split(), len(text.split()), need) for i, word in enumerate(words[:len(words) - need + 1])]
    prefixes = spark.createDataFrame(
        index, "word string, i int, label string, template array<string>, telling array<string>, run int, need int")
    least = min(row[-1] for row in index)

    held = blocks.withColumn("held", in_order(known)).where(F.size("held") >= least)
    size, of = F.size("held"), F.size("template")
    reach = F.least("i", "j") + 1 + F.least(of - 1 - F.col("i"), size - 1 - F.col("j"))
    pairs = (held.select("_row_id", "_row_hash", "words", "held", F.posexplode("held").alias("j", "word"))
             .join(F.broadcast(prefixes), "word").where((size >= F.col("need")) & (reach >= F.col("need")))
             .where((F.size(F.array_intersect("template", "held")) >= F.col("need")) & (F.size(F.array_except("telling", "held")) == 0)))

    def shared(i: Column) -> Column:
        run = F.slice("words", i, F.col("run"))
        return F.when(F.size(F.array_except("telling", run)) == 0, F.size(F.array_intersect("template", run))).otherwise(0)

    runs = F.sequence(F.lit(1), F.greatest(F.size("words") - F.col("run") + 1, F.lit(1)))
    best = pairs.withColumn("shared", F.array_max(F.transform(runs, shared)))
    return best.where(F.col("shared") >= F.col("need")).select(
        "_row_id", "_row_hash", "label", (F.col("shared") / of).alias("containment"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: list[tuple[str, str, str]] | None = None, containment: float = CONTAINMENT) -> DataFrame:
    """Licence phrases and notices of every row of ``docs``.

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word`` are the
    word numbers (from 0) where the first and the last one start, null if there are
    none. ``labels`` holds the labels of phrases and of matching templates, and
    ``score`` the largest containment, 1 for a phrase. Null and empty texts have no
    words and no labels. Every repeated row has a result of its own.
    """
    base = phrase_places(docs, phrases or PHRASES)
    found = (template_matches(docs, templates or TEMPLATES, containment).groupBy("_row_id", "_row_hash")
             .agg(F.collect_set("label").alias("more"), F.max("containment").alias("best")))
    joined = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    more = F.coalesce("more", F.array().cast("array<string>"))
    return base.join(found, ["_row_id", "_row_hash"], "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", more)).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(documents(spark, root))
