"""Removal of every repeated byte string of a given length, by suffix arrays.

A string of ``LENGTH`` bytes is repeated if it also starts anywhere else in the
corpus. To bring equal strings together, each is routed by an anchor: the run of
``ANCHOR`` bytes inside it with the smallest hash. Equal strings have equal
anchors at equal distances. Neighbouring strings with one anchor form a segment,
and only anchors that occur in different segments need a comparison; where all
segments of an anchor are equal, they are repeated as a whole.

The segments to compare are dealt into shards. Each shard sorts its suffixes by
refining the order of those still tied (Larsson and Sadakane), derives the
common prefixes of neighbours in text order (Kasai), and marks the strings that
a neighbour shares. An anchor with more segments than a shard may hold has
several shards, which are merged by searching the strings of one in the suffix
array of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, kept, row_key, shuffle_partitions
from cartwheel.llm.winnowing import gram_hashes, window_minima

LENGTH = 400
ANCHOR = 160
# Segments of one anchor that a shard holds, and bytes that are sorted at once.
SHARD_SEGMENTS = 4_000
SHARD_BYTES = 1_000_000
_SLICE = 1 << 19
_SPANS = "array<struct<start:int,end:int>>"


def _packed(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number in byte order."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    two = padded[:-1] << np.uint64(8) | padded[1:]
    four = two[:-2] << np.uint64(16) | two[2:]
    return (four[:-4] << np.uint64(32) | four[4:])[:len(text)]


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte array in order; a suffix sorts before its extensions."""
    n = len(text)
    packed = _packed(text)
    order = np.argsort(packed, kind="stable")
    # The last suffixes are shorter than eight bytes: their length breaks ties with zero bytes.
    short = np.maximum(8 - (n - order), 0)
    if n:
        fix = np.lexsort((-short, packed[order]))
        order, short = order[fix], short[fix]
    new = np.ones(n, bool)
    new[1:] = (packed[order][1:] != packed[order][:-1]) | (short[1:] != short[:-1])
    rank = np.zeros(n + 1, np.int64)  # of the first suffix in the same group, from 1; 0 is the empty suffix
    place = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank[order] = place + 1
    size = 8
    single = new & np.append(new[1:], True)
    tied = np.flatnonzero(~single)
    while len(tied):
        members = order[tied]
        follow = rank[np.minimum(members + size, n)]
        resort = np.lexsort((follow, rank[members]))
        members, follow = members[resort], follow[resort]
        order[tied] = members
        group = rank[members]
        new = np.ones(len(tied), bool)
        new[1:] = (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])
        rank[members] = tied[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))] + 1
        tied = tied[~(new & np.append(new[1:], True))]
        size *= 2
    return order


def _common(packed: np.ndarray, other: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Common prefix lengths of suffixes ``a`` and ``b`` of two packed texts, up to ``most``."""
    length = np.zeros(len(a), np.int64)
    going = np.flatnonzero(most > 0)
    while len(going):
        x = packed[a[going] + length[going]] ^ other[b[going] + length[going]]
        same = np.full(len(going), 8)
        differ = np.flatnonzero(x)
        # Leading zero bytes: the exponent of a float is exact enough once the lower half is out of the way.
        high = x[differ] >> np.uint64(32)
        value = np.where(high > 0, high, x[differ] & np.uint64(0xFFFFFFFF)).astype(np.float64)
        same[differ] = np.where(high > 0, 0, 4) + (32 - np.frexp(value)[1]) // 8
        length[going] = np.minimum(length[going] + same, most[going])
        going = going[(same == 8) & (length[going] < most[going])]
    return length


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each position, the common prefix of its suffix with the one before it in ``order``.

    In text order a value is at least the last one less one, and exactly that where
    the bytes before both suffixes agree; only the other values are compared.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = np.ones(n, bool)
    both = np.flatnonzero((at > 0) & (before > 0))
    fresh[both] = text[both - 1] != text[before[both] - 1]
    compare = np.flatnonzero(fresh & (before >= 0))
    packed = _packed(text)
    value = np.zeros(n, np.int64)
    value[compare] = _common(packed, packed, compare, before[compare], n - np.maximum(compare, before[compare]))
    last = np.maximum.accumulate(np.where(fresh, at, 0))
    return value[last] - (at - last)


class Shard:
    """The suffix array of some segments; only strings inside a segment count."""

    def __init__(self, segments: list[bytes], length: int):
        self.length = length
        self.text = np.frombuffer(b"".join(segments), np.uint8)
        sizes = np.array([len(s) for s in segments])
        self.starts = np.cumsum(sizes) - sizes
        owner = np.repeat(np.arange(len(segments)), sizes)
        whole = np.arange(len(self.text)) + length <= (self.starts + sizes)[owner]
        order = suffix_array(self.text)
        shared = common_prefixes(self.text, order)[order]
        # Strings that cross a segment's end may lie between two equal ones, so ties are groups, not neighbours.
        group = np.cumsum(shared < length)
        inside = whole[order]
        self.order, group = order[inside], group[inside]
        self.repeated = np.zeros(len(self.text), bool)
        equal = np.flatnonzero(group[1:] == group[:-1])
        self.repeated[self.order[equal]] = self.repeated[self.order[equal + 1]] = True

    def merge(self, other: Shard) -> None:
        """Mark, in both shards, the strings that stand in both."""
        mine, theirs = _packed(self.text), _packed(other.text)
        wanted = other.order
        low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(self.order))
        while len(self.order) and (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            a, b = self.order[middle], wanted[open_]
            n = _common(mine, theirs, a, b, np.full(len(a), self.length))
            less = (n < self.length) & (self.text[np.minimum(a + n, len(self.text) - 1)]
                                        < other.text[np.minimum(b + n, len(other.text) - 1)])
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        near = np.flatnonzero(low < len(self.order))
        a, b = self.order[low[near]], wanted[near]
        hit = _common(mine, theirs, a, b, np.full(len(a), self.length)) == self.length
        self.repeated[a[hit]] = other.repeated[b[hit]] = True

    def spans(self, i: int, size: int) -> list[dict[str, int]]:
        """Bytes of segment ``i`` that repeated strings cover."""
        return covered(np.flatnonzero(self.repeated[self.starts[i]:self.starts[i] + size]), self.length)


def covered(starts: np.ndarray, length: int) -> list[dict[str, int]]:
    """The union of the strings of ``length`` bytes at ascending ``starts``."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length) + 1
    first, last = starts[np.append(0, cut)], starts[np.append(cut - 1, len(starts) - 1)]
    return [{"start": int(a), "end": int(b) + length} for a, b in zip(first, last)]


def _segments(raw: bytes, length: int, anchor: int) -> Iterator[tuple[int, int, int, int]]:
    """(anchor hash, segment hash, start, end) of a text's segments."""
    text = np.frombuffer(raw, np.uint8)
    for begin in range(0, len(text) - length + 1, _SLICE):
        part = text[begin:begin + _SLICE + length - 1]
        hashes = gram_hashes(part, anchor)
        at = window_minima(hashes, length - anchor + 1)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        last = np.append(first[1:], len(at)) - 1
        for h, a, b in zip(hashes[at[first]].tolist(), (first + begin).tolist(), (last + begin + length).tolist()):
            yield h, xxhash.xxh3_64_intdigest(raw[a:b]) - (1 << 63), a, b


def repeated_spans(docs: DataFrame, length: int = LENGTH, anchor: int = ANCHOR) -> DataFrame:
    """Row keys of ``docs`` with ``spans``, parts of the text's bytes that are repeated; spans may overlap."""
    @F.pandas_udf("array<struct<anchor:long,mark:long,start:int,end:int>>")
    def segments(texts: pd.Series) -> pd.Series:
        names = ("anchor", "mark", "start", "end")
        return pd.Series([[dict(zip(names, s)) for s in _segments((t or "").encode(), length, anchor)]
                          for t in texts], dtype="object")

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        return pd.Series([[raw[w["start"]:w["end"]] for w in ws] for raw, ws in zip(map(str.encode, texts), wanted)],
                         dtype="object")

    found = kept(docs.where(F.octet_length("text") >= length).select(*row_key(), F.explode(segments("text")).alias("s"))
                 .select("_row_id", "_row_hash", "s.*"))
    anchors = (found.groupBy("anchor").agg(F.count("mark").alias("n"), F.min("mark").alias("a"), F.max("mark").alias("b"))
               .where("n > 1").select("anchor", (F.col("a") == F.col("b")).alias("alike")))
    shared = kept(found.join(anchors, "anchor"))

    # One occurrence of each segment that has to be compared.
    several = (shared.where("NOT alike").groupBy("anchor", "mark")
               .agg(F.count("start").alias("n"), *[F.first(c).alias(c) for c in ("_row_id", "_row_hash", "start", "end")]))
    wanted = several.groupBy("_row_id", "_row_hash").agg(F.collect_list(F.struct("anchor", "mark", "start", "end")).alias("w"))
    keys = dict(zip(("_row_id", "_row_hash"), row_key()))
    texts = (docs.select("doc_id", "text").withColumns(keys).join(wanted, ["_row_id", "_row_hash"])
             .select(F.explode(F.arrays_zip("w", cut("text", "w").alias("raw"))).alias("s"))
             .select("s.w.anchor", "s.w.mark", "s.raw"))
    compared = _compare(texts, several.groupBy("anchor").agg(F.count("mark").alias("segments")), length)
    whole = several.where("n > 1").select("anchor", "mark", F.array(F.struct(
        F.lit(0).alias("start"), (F.col("end") - F.col("start")).alias("end"))).alias("spans"))
    parts = (compared.union(whole).groupBy("anchor", "mark").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    moved = F.transform("spans", lambda s: F.struct(
        (s["start"] + F.col("start")).alias("start"), (s["end"] + F.col("start")).alias("end")))
    every = (shared.where("NOT alike").join(parts, ["anchor", "mark"]).select("_row_id", "_row_hash", moved.alias("spans"))
             .union(shared.where("alike").select("_row_id", "_row_hash", F.array(F.struct("start", "end")))))
    return every.groupBy("_row_id", "_row_hash").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def _compare(texts: DataFrame, sizes: DataFrame, length: int) -> DataFrame:
    """The repeated spans of segments, given as (anchor, mark, raw), one row for each content.

    An anchor's segments are dealt into shards of about ``SHARD_SEGMENTS``; each pair of
    its shards is merged in a task of its own.
    """
    shards = F.ceil(F.col("segments") / SHARD_SEGMENTS).cast("int")
    dealt = texts.join(sizes, "anchor").withColumn("shard", F.pmod(F.xxhash64("mark"), shards).cast("int"))
    met = dealt.select("anchor", "mark", "raw", "shard", F.explode(F.sequence(F.lit(0), shards - 1)).alias("other"))
    columns = ["anchor", "mark", "spans"]

    def mark(rows: pd.DataFrame, shard: Shard) -> pd.DataFrame:
        spans = [shard.spans(i, len(raw)) for i, raw in enumerate(rows["raw"])]
        return rows.assign(spans=spans)[[bool(s) for s in spans]][columns]

    def groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows of one anchor and pair of shards."""
        rest = None
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch])
            keys = batch[["anchor", "low", "high"]].to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            edges = [0, *cuts.tolist()]
            for a, b in zip(edges, edges[1:]):
                yield batch.iloc[a:b]
            rest = batch.iloc[edges[-1]:]
        if rest is not None:
            yield rest

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        some, size = [], 0
        for rows in groups(batches):
            if rows["low"].iloc[0] != rows["high"].iloc[0]:
                sides = [part for _, part in rows.groupby("shard")]
                if len(sides) == 2:
                    one, two = (Shard(list(part["raw"]), length) for part in sides)
                    one.merge(two)
                    yield mark(sides[0], one)
                    yield mark(sides[1], two)
                continue
            some.append(rows)
            size += int(rows["raw"].str.len().sum())
            if size >= SHARD_BYTES:
                both = pd.concat(some)
                yield mark(both, Shard(list(both["raw"]), length))
                some, size = [], 0
        if some:
            both = pd.concat(some)
            yield mark(both, Shard(list(both["raw"]), length))

    return (met.withColumns({"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}).drop("other")
            .repartition(shuffle_partitions(texts), "anchor", "low", "high")
            .sortWithinPartitions("anchor", "low", "high")
            .mapInPandas(compare, f"anchor long, mark long, spans {_SPANS}"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``left``, the bytes that remain, for every row.

    Every byte covered by a string of ``length`` bytes that also starts elsewhere,
    in the same text or another, is removed; overlapping occurrences count, and
    all is judged on the texts as given. ``left`` is binary, since a cut may split
    a character. Null texts count as empty. A repeated row is a repeat of its text.
    """
    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, left binary")
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, found):
            raw = (text or "").encode()
            if spans is None or not len(spans):
                out.append((len(raw), 0, 0, raw))
                continue
            edge = np.zeros(len(raw) + 1, np.int64)
            np.add.at(edge, [s["start"] for s in spans], 1)
            np.add.at(edge, [s["end"] for s in spans], -1)
            gone = np.cumsum(edge)[:-1] > 0
            out.append((len(raw), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()),
                        np.frombuffer(raw, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "left"])

    keys = dict(zip(("_row_id", "_row_hash"), row_key()))
    return (docs.select("doc_id", "text").withColumns(keys).join(repeated_spans(docs, length), ["_row_id", "_row_hash"], "left")
            .select("doc_id", remove("text", "spans").alias("r")).select("doc_id", "r.*"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Bytes that every document loses as repeats, and the digest of what remains."""
    return without_repeats(documents(spark, root)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))
