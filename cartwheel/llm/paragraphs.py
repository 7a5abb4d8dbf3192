"""Near-duplicate paragraphs by MinHash banding.

Distinct paragraphs get MinHash values over their five-word shingles, cut into
bands. Paragraphs that agree in a band are candidates, and exact Jaccard similarity
verifies them. First each is compared with one representative of its band and with
its neighbour there, in an order that differs by band, which joins most copies at
little cost. Where a band's members are not all connected by then, as with notices
that share a template, all of them are compared with one another, in blocks of
bounded size. Connected pairs form classes, of which the first occurrence stays.
Paragraphs too short for a shingle are grouped by their exact text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, kept, roots, row_key
from cartwheel.llm.components import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Shorter paragraphs, such as headings and closing words, recur in unrelated documents.
PASSAGE_WORDS = 20
# Two paragraphs at the threshold share no band with a chance of (1 - 0.8**3)**10, under 0.1 %.
BANDS, BAND_ROWS = 10, 3
# Members of a band are compared by blocks of about so many, two blocks in a task's group.
BLOCK = 1000


def _multipliers(n: int) -> np.ndarray:
    """Odd 64-bit factors, by a linear congruential rule."""
    out, x = [], 0x9E3779B97F4A7C15
    for _ in range(n):
        x = (x * 6364136223846793005 + 1442695040888963407) % (1 << 64)
        out.append(x | 1)
    return np.array(out, np.uint64)


def band_values(paragraphs: list[list[bytes]], words: int = SHINGLE_WORDS, bands: int = BANDS,
                rows: int = BAND_ROWS) -> np.ndarray:
    """One row of band values for each paragraph, given as words, at least ``words`` of them."""
    hashes = np.fromiter((zlib.crc32(w) for p in paragraphs for w in p), np.uint64)
    factors = _multipliers(words + bands * rows)
    n = len(hashes) - words + 1
    grams = sum(hashes[i:i + n] * factors[i] for i in range(words))
    grams ^= grams >> np.uint64(29)
    sizes = np.array([len(p) for p in paragraphs])
    starts = np.cumsum(sizes) - sizes
    ends = np.minimum(starts + sizes - words + 1, n)
    # Values between a paragraph's last shingle and the next paragraph belong to neither.
    cuts = np.stack([starts, ends], 1).ravel()
    padded = np.append(grams, np.uint64(0))
    out = np.zeros((len(paragraphs), bands), np.uint64)
    for i in range(bands * rows):
        mixed = padded * factors[words + i]
        mixed ^= mixed >> np.uint64(32)
        least = np.minimum.reduceat(mixed * factors[words + i], cuts)[::2]
        out[:, i // rows] = out[:, i // rows] * np.uint64(0x9E3779B97F4A7C15) + least
    return out.view(np.int64)


def shingles(text: str, words: int = SHINGLE_WORDS) -> set[bytes]:
    w = text.encode().lower().split()
    return {b" ".join(w[i:i + words]) for i in range(max(1, len(w) - words + 1))}


def _meetings(texts: DataFrame) -> DataFrame:
    """Paragraph hashes that agree in a band with others: ``n`` of them, the first one and the one before."""
    @F.pandas_udf("array<long>")
    def bands(found: pd.Series) -> pd.Series:
        words = [t.encode().lower().split() for t in found]
        return pd.Series(list(band_values(words)) if words else [], dtype="object")

    names = [f"band{i}" for i in range(BANDS)]
    each = texts.select("mark", bands("paragraph").alias("values")).select(
        "mark", *[F.col("values")[i].alias(name) for i, name in enumerate(names)])
    # Equal paragraphs have equal values, so any of them stands for all: one row is shuffled, not one for each band.
    once = each.groupBy("mark").agg(*[F.min(name).alias(name) for name in names])
    banded = once.select("mark", F.posexplode(F.array(*names)).alias("band", "value"))
    members = Window.partitionBy("band", "value")
    order = members.orderBy(F.xxhash64("mark", "band"), "mark")
    return banded.select("mark", "band", "value", F.count("mark").over(members).alias("n"),
                         F.first("mark").over(order).alias("head"), F.lag("mark").over(order).alias("last")).where("n > 1")


def close_pairs(paragraphs: list[str], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of ``paragraphs`` that meet ``similarity``, both ways round."""
    sets = [shingles(p) for p in paragraphs]
    sizes = np.array([len(x) for x in sets])
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(g, len(numbers)) for x in sets for g in x])
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(ids) > 1
    rows, ids = rows[shared[ids]], (np.cumsum(shared) - 1)[ids[shared[ids]]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 2048):
        part = (ids >= start) & (ids < start + 2048)
        held = np.zeros((len(sets), 2048), np.float32)
        held[rows[part], ids[part] - start] = 1
        both += held @ held.T
    return np.nonzero(both >= similarity * (sizes[:, None] + sizes - both))


def _links_in_bands(met: DataFrame, texts: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect all similar members of those bands that ``classes`` leaves in several parts."""
    def links(block: pd.DataFrame) -> pd.DataFrame:
        marks = block["mark"].to_numpy()
        root = roots(len(marks), *close_pairs(list(block["paragraph"]), similarity))
        moved = root != np.arange(len(marks))
        return pd.DataFrame({"a": marks[moved], "b": marks[root[moved]]})

    # Of up to three members, the first and the one before are all others.
    large = (met.where("n > 3").join(classes, F.col("mark") == F.col("vertex"), "left")
             .select("mark", "band", "value", "n", F.coalesce("component", "mark").alias("class")))
    parted = (large.groupBy("band", "value").agg(F.min("class").alias("least"), F.max("class").alias("most"))
              .where("least < most").select("band", "value"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (large.join(parted, ["band", "value"]).withColumn("own", F.pmod(F.xxhash64("mark"), blocks).cast("int"))
             .select("mark", "band", "value", "n", "own", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
             .where((F.col("n") <= BLOCK) | (F.col("own") != F.col("other")))
             .select("mark", "band", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    return dealt.join(texts, "mark").groupBy("band", "value", "i", "j").applyInPandas(links, "a long, b long")


def similar_paragraphs(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(vertex, component) of paragraphs that have a near duplicate with other words.

    ``texts`` has the columns ``mark``, a hash of the paragraph, and ``paragraph``,
    of at least ``SHINGLE_WORDS`` words.
    """
    @F.pandas_udf("boolean")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(map(shingles, a), map(shingles, b)):
            both = len(x & y)
            out.append(both >= similarity * (len(x) + len(y) - both))
        return pd.Series(out, dtype="bool")

    met = kept(_meetings(texts))
    texts = kept(texts.join(met.select("mark").distinct(), "mark", "left_semi").dropDuplicates(["mark"]))
    pairs = (met.select("mark", F.explode(F.array_distinct(F.array("head", "last"))).alias("other"))
             .where("mark != other").select(F.least("mark", "other").alias("a"), F.greatest("mark", "other").alias("b"))
             .distinct())
    sides = pairs.select(F.explode(F.array("a", "b")).alias("mark"), "a", "b")
    joined = (sides.join(texts, "mark").groupBy("a", "b")
              .agg(F.min("paragraph").alias("x"), F.max("paragraph").alias("y")))
    classes = components(joined.where(alike("x", "y")).select("a", "b"))
    return components(classes.toDF("a", "b").union(_links_in_bands(met, texts, classes, similarity)))


def _has_words(c: Column, n: int) -> Column:
    """Whether ``c`` has ``n`` words or more; reads no further than that."""
    return c.rlike(rf"^\s*+\S++(?:\s++\S++){{{n - 1}}}")


def repeated_paragraphs(docs: DataFrame, min_words: int = SHINGLE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """For each row of ``docs``: ``n_paragraphs``, ``repeated``, ``removed`` and ``short_repeated``.

    Paragraphs are lines. ``repeated`` lists the positions of passages, of
    ``PASSAGE_WORDS`` words or more, that occur elsewhere, alike or nearly so;
    ``removed`` leaves out the first occurrence of each class, by ``doc_id`` and
    position. ``short_repeated`` lists shorter paragraphs that occur elsewhere: they
    are no sign of a copied text, so none is removed. Paragraphs under ``min_words`` words are
    never repeated, nor are blank ones; those under ``SHINGLE_WORDS`` words only repeat
    equal ones. Null texts have no paragraphs. Rows that repeat id and text are
    one document; rows without ``doc_id`` come last.
    """
    lines = F.split("text", "\n")
    found = docs.select(*row_key(), F.posexplode(lines).alias("pos", "paragraph")).where(
        _has_words(F.col("paragraph"), max(min_words, 1)))
    texts = found.where(_has_words(F.col("paragraph"), SHINGLE_WORDS)).select(
        F.xxhash64("paragraph").alias("mark"), "paragraph")
    classes = similar_paragraphs(texts, similarity)
    place = F.col("_row_id").cast("decimal(38,0)") * F.lit(2 ** 31) + F.col("pos")
    places = found.select("_row_id", "_row_hash", "pos", place.cast("decimal(38,0)").alias("place"),
                          F.xxhash64("paragraph").alias("mark"), _has_words(F.col("paragraph"), PASSAGE_WORDS).alias("passage"))
    named = (places.groupBy("mark").agg(F.min("place").alias("first"), F.max("place").alias("last"))
             .join(classes, F.col("mark") == F.col("vertex"), "left")
             .select("mark", "first", "last", F.coalesce("component", "mark").alias("class")))
    firsts = named.groupBy("class").agg(F.min("first").alias("first"), F.max("last").alias("last")).where("first < last")
    repeated = named.select("mark", "class").join(firsts, "class").select("mark", "first")
    later = F.col("place") > F.col("first")
    lists = {"repeated": F.col("passage"), "removed": F.col("passage") & later, "short_repeated": ~F.col("passage")}
    by_row = places.join(repeated, "mark").groupBy("_row_id", "_row_hash").agg(
        *[F.array_sort(F.collect_set(F.when(chosen, F.col("pos")))).alias(name) for name, chosen in lists.items()])
    none = F.array().cast("array<int>")
    return (docs.select(*row_key(), "doc_id", F.coalesce(F.size(lines), F.lit(0)).alias("n_paragraphs"))
            .withColumn("n_paragraphs", F.greatest("n_paragraphs", F.lit(0)).cast("long"))
            .join(by_row, ["_row_id", "_row_hash"], "left")
            .select("doc_id", "n_paragraphs", *[F.coalesce(name, none).alias(name) for name in lists]))


def document_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Passages of every document that recur in the corpus, those to remove, and short paragraphs that recur."""
    found = repeated_paragraphs(documents(spark, root), min_words=1)
    counts = [F.size(c).cast("long").alias(f"n_{c}") for c in ("repeated", "removed", "short_repeated")]
    return found.select("doc_id", "n_paragraphs", *counts, "repeated", "removed", "short_repeated")
