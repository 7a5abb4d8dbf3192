"""Benchmark passages in training documents.

The words of the benchmark items form a generalised suffix automaton. Streaming a
document's words through it gives, at each word, the longest run ending there
that also stands in an item. Runs of ``WINDOW`` words or more are contaminated;
an item of fewer words counts only as a whole.

Items are taken in blocks of a bounded number of words. Each block has an
automaton of its own and a pass over the documents, so what a task holds does
not grow with the benchmark.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, row_key
from cartwheel.sources.tables import read_table

WINDOW = 10
BLOCK_WORDS = 500_000
# Documents with a larger part of their words in benchmark passages are dropped, not cut.
MAX_COVERAGE = 0.5
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() and c < 128 or c > 127 else 32 for c in range(256))
_WORD = re.compile(rb"[^ ]+")
_TABLE = 1 << 22
_SPANS = "array<struct<start:int,end:int>>"


def _words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode().translate(_FOLD).split()


class Items:
    """A generalised suffix automaton over the words of benchmark items."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.owners: dict[tuple[int, ...], set[str]] = {}
        self.pairs = np.zeros(_TABLE, bool)
        for name, words in items:
            codes = [self.ids.setdefault(w, len(self.ids)) for w in words]
            last = 0
            for c in codes:
                last = self._extend(last, c)
            size = min(window, len(codes))
            for i in range(len(codes) - size + 1):
                self.owners.setdefault(tuple(codes[i:i + size]), set()).update([] if name is None else [name])
            a = np.array(codes, np.int64)
            self.pairs[self._slot(a[:-1], a[1:])] = True
        self.sizes = sorted({len(w) for w in self.owners})

    @staticmethod
    def _slot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (a * 1_000_003 + b) & (_TABLE - 1)

    def _copy(self, state: int, last: int, c: int) -> int:
        """A state for the shorter strings of ``state``, which ``last`` reaches by ``c``."""
        new = len(self.next)
        self.next.append(dict(self.next[state]))
        self.link.append(self.link[state])
        self.length.append(self.length[last] + 1)
        self.link[state] = new
        while last >= 0 and self.next[last].get(c) == state:
            self.next[last][c] = new
            last = self.link[last]
        return new

    def _extend(self, last: int, c: int) -> int:
        if (to := self.next[last].get(c)) is not None:
            return to if self.length[to] == self.length[last] + 1 else self._copy(to, last, c)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        while last >= 0 and c not in self.next[last]:
            self.next[last][c] = new
            last = self.link[last]
        if last >= 0:
            to = self.next[last][c]
            self.link[new] = to if self.length[to] == self.length[last] + 1 else self._copy(to, last, c)
        return new

    def _stretches(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Parts of a document whose neighbouring words are neighbours in items too."""
        known = codes >= 0
        least = self.sizes[0]
        if least == 1:
            linked = known
        else:
            linked = known[:-1] & known[1:] & self.pairs[self._slot(codes[:-1], codes[1:])]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], linked, [False]])))
        more = int(least > 1)
        for start, end in edges.reshape(-1, 2):
            if end - start + more >= least:
                yield int(start), int(end) + more

    def find(self, words: list[bytes]) -> tuple[list[dict[str, int]], list[str]]:
        """Spans of words inside items, and the names of those items."""
        spans: list[dict[str, int]] = []
        names: set[str] = set()
        if not self.sizes or len(words) < self.sizes[0]:
            return spans, []
        get = self.ids.get
        codes = np.fromiter((get(w, -1) for w in words), np.int64, len(words))
        for start, end in self._stretches(codes):
            part = codes[start:end].tolist()
            state = length = 0
            for i, c in enumerate(part, 1):
                while state and c not in self.next[state]:
                    state = self.link[state]
                    length = self.length[state]
                if c in self.next[state]:
                    state, length = self.next[state][c], length + 1
                for size in self.sizes:
                    if size > length:
                        break
                    owners = self.owners.get(tuple(part[i - size:i]))
                    if owners is not None:
                        names |= owners
                        first = start + i - size
                        while spans and spans[-1]["end"] >= first:
                            first = min(first, spans.pop()["start"])
                        spans.append({"start": first, "end": start + i})
        return spans, sorted(names)


def _blocks(benchmark: DataFrame, words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        item = _words(row["text"])
        if item:
            block.append((row["item_id"], item))
            size += len(item)
        if size >= words:
            yield block
            block, size = [], 0
    if block:
        yield block


def _union_length(spans: Column) -> Column:
    """Words in the union of spans that may overlap."""
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).alias("n"))
    return F.aggregate(F.array_sort(spans), start, lambda s, x: F.struct(
        F.greatest(s["reach"], x["end"]).alias("reach"),
        (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["reach"], x["start"]))).alias("n")), lambda s: s["n"])


def passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
             block_words: int = BLOCK_WORDS) -> DataFrame:
    """Keys of the contaminated rows of ``docs`` with ``spans``, ``items`` and ``n_hit``.

    Spans count words from 0 and end before ``end``. Rows that repeat id and text
    share one row here. Null and empty texts and items have no words and match
    nothing; an item without ``item_id`` is found but not named.
    """
    spark = docs.sparkSession

    def scan(block: list[tuple[str | None, list[bytes]]]) -> DataFrame:
        sent = spark.sparkContext.broadcast(Items(block, window))

        @F.pandas_udf(f"spans {_SPANS}, items array<string>")
        def find(texts: pd.Series) -> pd.DataFrame:
            return pd.DataFrame([sent.value.find(_words(t)) for t in texts], columns=["spans", "items"])

        return docs.select(*row_key(), find("text").alias("f")).where(F.size("f.spans") > 0)

    found = [scan(block) for block in _blocks(benchmark, block_words)]
    if not found:
        found = [docs.select(*row_key(), F.lit(None).cast(f"struct<spans:{_SPANS},items:array<string>>").alias("f"))
                 .where(F.lit(False))]
    hits = found[0]
    for more in found[1:]:
        hits = hits.union(more)
    return (hits.groupBy("_row_id", "_row_hash")
            .agg(F.flatten(F.collect_set("f.spans")).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("f.items")))).alias("items"))
            .withColumn("n_hit", _union_length(F.col("spans"))))


def _n_words() -> Column:
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(_words(t)) for t in texts], dtype="int64")

    return count("text")


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without benchmark passages.

    Passages are cut from their first to their last word. Documents with more
    than ``max_coverage`` of their words in passages are dropped. Clean rows,
    null texts included, stay as they are.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, found in zip(texts, spans):
            if found is None or not len(found):
                out.append(text)
                continue
            raw = text.encode()
            words = [m.span() for m in _WORD.finditer(raw.translate(_FOLD))]
            inside = np.zeros(len(raw), bool)
            for s in found:
                inside[words[s["start"]][0]:words[s["end"] - 1][1]] = True
            if inside.sum() and _share(found, len(words)) > max_coverage:
                out.append(None)
            else:
                out.append(np.frombuffer(raw, np.uint8)[~inside].tobytes().decode())
        return pd.Series(out, dtype="object")

    hits = passages(docs, benchmark, window).select("_row_id", "_row_hash", F.col("spans").alias("_spans"))
    names = dict(zip(("_row_id", "_row_hash"), row_key()))
    cutting = docs.withColumns(names).join(hits, ["_row_id", "_row_hash"], "left").withColumn("_cut", cut("text", "_spans"))
    left = cutting.where("_spans IS NULL OR _cut IS NOT NULL")
    return left.select(*[F.col("_cut").alias("text") if c == "text" else F.col(c) for c in docs.columns])


def _share(spans: list, n_words: int) -> float:
    inside = np.zeros(n_words, bool)
    for s in spans:
        inside[s["start"]:s["end"]] = True
    return float(inside.mean())


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words and items in every document."""
    docs = documents(spark, root)
    hits = passages(docs, read_table(spark, root, "benchmark"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return docs.select(*row_key(), "doc_id", _n_words().alias("n_words")).join(hits, ["_row_id", "_row_hash"], "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
