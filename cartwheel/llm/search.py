"""Ranked lexical search turned around: the queries are indexed, the documents stream by.

A set of search items is small next to a corpus. Their terms form an inverted index,
broadcast in blocks of bounded size, and every document's term counts run through it.
Each task keeps a heap of the best documents for each item, and the heaps are merged.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import documents
from cartwheel.session import stored
from cartwheel.sources.tables import read_table

TOP = 10
# Pairs of item and term that one block of the index holds, which bounds what is broadcast.
PAIRS_PER_BLOCK = 500_000
# Scores, and additions to them, that a task makes at once.
CELLS = 1_000_000

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A-Z are
# lower-cased. In UTF-8 the latter consist of bytes from 128, so a table of bytes does both.
TERM = r"[0-9A-Za-z\x{80}-\x{10ffff}]+"
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text in order; none for a null."""
    return text.translate(_TERM_BYTES).split() if text else []


class Index:
    """Inverted index over pairs of item id and term; items are numbered in order of ``ids``."""

    def __init__(self, pairs: list[tuple]):
        self.ids = list(dict.fromkeys(item for item, _ in pairs))
        self.vocabulary = {t: i for i, t in enumerate(sorted({t for _, t in pairs}))}
        item_number = {item: i for i, item in enumerate(self.ids)}
        numbers = sorted((self.vocabulary[t], item_number[item]) for item, t in pairs)
        term, self.items = np.array(numbers, np.int64).T
        self.starts = np.searchsorted(term, np.arange(len(self.vocabulary) + 1))

    def count(self, text: bytes | None) -> tuple[int, list[int], list[int]]:
        """Number of all terms of a text, and the number and occurrences of each that an item holds."""
        found = terms(text)
        known = Counter(map(self.vocabulary.get, found))
        known.pop(None, None)
        return len(found), list(known), list(known.values())

    def scores(self, numbers: list[np.ndarray], counts: list[np.ndarray], norms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score of each document (row) for each item (column)."""
        doc = np.repeat(np.arange(len(numbers)), [len(x) for x in numbers])
        term, tf = (np.concatenate(x).astype(np.int64) for x in (numbers, counts))
        value = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norms[doc]))
        n_items = self.starts[term + 1] - self.starts[term]
        ends = np.cumsum(n_items)
        out = np.zeros(len(numbers) * len(self.ids), np.int64)
        cuts = np.unique(np.searchsorted(ends, np.arange(0, ends[-1] + CELLS, CELLS)))
        for a, b in zip(cuts, [*cuts[1:], len(term)]):
            # Each count goes to all items that hold the term.
            n = n_items[a:b]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            item = self.items[np.repeat(self.starts[term[a:b]], n) + step]
            np.add.at(out, np.repeat(doc[a:b], n) * len(self.ids) + item, np.repeat(value[a:b], n))
        return out.reshape(len(numbers), len(self.ids))


def _blocks(items: DataFrame) -> Iterator[Index]:
    """The index in blocks of bounded size; rows that share an id are one item."""
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    pairs = stored(items.select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))
                   .distinct(), "search_items")
    n = math.ceil(pairs.count() / PAIRS_PER_BLOCK)
    for block in range(n):
        rows = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(n)) == block).collect()
        if rows:
            yield Index([(item, term.encode()) for item, term in rows])


def _term_counts(docs: DataFrame, index) -> DataFrame:
    """(doc_id, n_terms, numbers, counts) of every document, for the terms of a broadcast index."""
    def count(batches):
        for batch in batches:
            n, numbers, counts = zip(*map(index.value.count, batch["text"])) if len(batch) else ((), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_terms": n, "numbers": numbers, "counts": counts})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInPandas(
        count, "doc_id long, n_terms long, numbers array<int>, counts array<int>")


def _best(counted: DataFrame, index, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """The heaps of all tasks: at most ``k`` rows (item, doc_id, score) for each task and item."""
    def search(batches):
        own, width = index.value, len(index.value.ids)
        heaps = [[] for _ in range(width)]
        low, last = np.ones(width, np.int64), np.full(width, np.iinfo(np.int64).max)  # what a document has to beat
        size = 64  # few at first, so that most documents meet full heaps
        for batch in batches:
            at = 0
            while at < len(batch):
                part = batch.iloc[at:at + size]
                at, size = at + size, max(1, min(2 * size, CELLS // width))
                ids = part["doc_id"].to_numpy()
                norms = 10 + 90 * part["n_terms"].to_numpy() * n_docs // n_terms
                scores = own.scores(list(part["numbers"]), list(part["counts"]), norms, weights)
                row, item = np.nonzero((scores > low) | ((scores == low) & (ids[:, None] < last)))
                for i, score, doc in zip(item.tolist(), scores[row, item].tolist(), ids[row].tolist()):
                    heap = heaps[i]
                    if len(heap) < k:
                        heapq.heappush(heap, (score, -doc))
                    else:
                        heapq.heappushpop(heap, (score, -doc))
                    if len(heap) == k:
                        low[i], last[i] = heap[0][0], -heap[0][1]
        yield pd.DataFrame([(i, -doc, score) for i, heap in enumerate(heaps) for score, doc in heap],
                           columns=["item", "doc_id", "score"])

    # Rows without an id stand behind all others.
    rows = counted.where(F.size("numbers") > 0).withColumn("doc_id", F.coalesce("doc_id", F.lit(2 ** 63 - 1)))
    return rows.mapInPandas(search, "item int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id, score.

    With N documents that have terms, L terms in all, n in the document, df documents that hold
    a term and tf occurrences of it, the score sums w * ((1e9 * tf) div (1000 * tf + 8 * m)) over
    the item's distinct terms, where w = floor(1000 * ln((2N + 2) / (2df + 1))) and
    m = 10 + (90 * n * N) div L. Documents that score 0 are left out, equal scores go by doc_id.

    Only ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of ``items`` are used. Null
    texts have no terms. Each row of ``docs`` is a document, so a repeated row takes several ranks;
    rows without doc_id come last among equals. Rows of ``items`` that share an id, or have none,
    are one item with the terms of all. Without items or documents there are no rows.
    """
    spark = docs.sparkSession
    found = None
    for index in _blocks(items):
        shared = spark.sparkContext.broadcast(index)
        counted = stored(_term_counts(docs, shared), "search_counts")
        n_docs, n_terms = counted.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        df = np.zeros(len(index.vocabulary), np.int64)
        for number, n in counted.select(F.explode("numbers").alias("t")).groupBy("t").count().collect():  # a block's terms
            df[number] = n
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in df], np.int64)
        best = _best(counted, shared, weights, n_docs, n_terms or 1, k)
        ids = spark.createDataFrame(list(enumerate(index.ids)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = best.join(ids, "item")
        found = best if found is None else found.union(best)
    if found is None:
        found = items.select(F.lit(0).alias("item"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"),
                             "item_id").where("false")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.when(F.col("doc_id") < 2 ** 63 - 1, F.col("doc_id")).alias("doc_id"), "score")


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that each benchmark item ranks highest."""
    return search(documents(spark, root), read_table(spark, root, "benchmark"))
