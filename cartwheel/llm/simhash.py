"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of
the text's word shingles. Two documents are linked when their fingerprints
differ in few bits, and linked documents form groups.

Candidates come from an inverted index on the byte positions of distinct
fingerprints. ``max_distance`` differing bits touch at most as many of the eight
bytes, so linked fingerprints are guaranteed ``8 - max_distance`` shared
positional bytes. Lists of single bytes would each hold a 256th of the corpus,
so the count is taken by the index itself: each list stands for one choice of
that many positions and their bytes, and meeting in a list is having the
guaranteed number of matches. The bytes left free bound a list to
``256 ** max_distance`` distinct fingerprints; inside a list the bit distance is
verified by looking up each fingerprint's neighbours, never by pairing members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, kept, roots, shuffle_partitions
from cartwheel.llm.components import components

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_BLOCK = 1 << 16


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number.

    Words are runs without ASCII white space, A-Z lower-cased. A text of fewer
    words than a shingle is one shingle; null or no words give 0.
    """
    w = (text or "").encode().lower().split()
    if not w:
        return 0
    h = xxhash.xxh64_intdigest
    grams = zip(*(w[i:] for i in range(words))) if len(w) > words else [w]
    ones, n = np.zeros(64, np.int64), max(1, len(w) - words + 1)
    hashes = np.fromiter((h(b" ".join(g), 42) for g in grams), np.uint64, n)
    for i in range(0, n, _BLOCK):
        octets = hashes[i:i + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, a hash of the text and the fingerprint of each row."""
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("_row_hash"), prints("text").alias("fingerprint"))


def _position_masks(max_distance: int) -> list[int]:
    """For each choice of guaranteed positions, the mask that keeps their bytes."""
    full = (1 << 64) - 1
    return [full & ~sum(0xFF << 8 * p for p in free) for free in combinations(range(8), max_distance)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _neighbour_masks(keep: int, max_distance: int) -> np.ndarray:
    """Every way to flip up to ``max_distance`` of the bits that ``keep`` leaves free."""
    bits = [1 << i for i in range(64) if not keep >> i & 1]
    return np.array([sum(c) for d in range(1, max_distance + 1) for c in combinations(bits, d)], np.uint64)


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within ``max_distance`` bits.

    Of each set of fingerprints that one index list connects, every member is
    linked to one of them, so groups are whole and their size adds no more links
    than it has members.
    """
    if not 0 < max_distance < 4:
        raise ValueError("max_distance must be 1, 2 or 3")
    keeps = _position_masks(max_distance)
    flips = [_neighbour_masks(k, max_distance) for k in keeps]

    def verify(which: int, members: np.ndarray) -> pd.DataFrame:
        """Members are the sorted fingerprints of whole lists of one choice of positions."""
        found = []
        for flip in flips[which]:
            wanted = members ^ flip
            at = np.minimum(np.searchsorted(members, wanted), len(members) - 1)
            hit = np.flatnonzero((members[at] == wanted) & (members < wanted))
            found.append(np.stack([hit, at[hit]]))
        a, b = np.concatenate(found, axis=1)
        root = roots(len(members), a, b)
        moved = np.flatnonzero(root != np.arange(len(members)))
        return pd.DataFrame({"a": members[moved].view(np.int64), "b": members[root[moved]].view(np.int64)})

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            if rest is not None:
                batch = pd.concat([rest, batch])
            last = (batch["which"] == batch["which"].iloc[-1]) & (batch["key"] == batch["key"].iloc[-1])
            yield from lists(batch[~last])
            rest = batch[last]
        if rest is not None:
            yield from lists(rest)

    def lists(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        shared = rows[rows.duplicated(["which", "key"], keep=False)]
        for which, part in shared.groupby("which"):
            yield verify(int(which), np.sort(part["fingerprint"].to_numpy(np.int64).view(np.uint64)))

    index = F.explode(F.array(*[
        F.struct(F.lit(i).alias("which"), F.col("fingerprint").bitwiseAND(F.lit(_signed(k))).alias("key"))
        for i, k in enumerate(keeps)]))
    return (prints.select("fingerprint").distinct().select(index.alias("p"), "fingerprint")
            .select("p.which", "p.key", "fingerprint")
            .repartition(shuffle_partitions(prints), "which", "key")
            .sortWithinPartitions("which", "key")
            .mapInPandas(scan, "a long, b long"))


def groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``_row_hash``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` of the row's group. Null and
    empty texts have fingerprint 0 and are linked like any other. Rows without
    a ``doc_id`` take part in links but name no group; a group of only such rows
    has a null ``component_id``. Repeated rows are returned as often as they occur.
    """
    prints = kept(with_fingerprint(docs, words))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    members = components(links(prints, max_distance))
    joined = distinct.join(members, distinct.fingerprint == members.vertex, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    names = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = joined.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(*prints.columns, "component_id")


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS,
                            max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` are kept, as no group can be named after them. Of rows
    that repeat id and text, one stays.
    """
    gone = (groups(docs, words, max_distance).where("doc_id != component_id")
            .select("doc_id", F.col("_row_hash")).distinct())
    left = docs.withColumn("_row_hash", F.xxhash64("text")).join(gone, ["doc_id", "_row_hash"], "left_anti")
    once = left.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "_row_hash"])
    return once.union(left.where("doc_id IS NULL")).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, with the fingerprint in hexadecimal."""
    found = groups(documents(spark, root))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
