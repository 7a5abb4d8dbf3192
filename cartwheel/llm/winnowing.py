"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed; of each ``window`` consecutive
hashes the smallest is selected, the rightmost one if several are equal. Two
texts that share ``gram + window - 1`` consecutive characters therefore share a
selected hash, and its positions tell where.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, shuffle_partitions

GRAM = 16
WINDOW = 33
_BASE = 0x9E3779B97F4A7C15
# A number holds a hash of 44 bits and a position of 20.
_PLACES = 1 << 20
_SLICE = 1 << 19


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """44-bit hashes of all runs of ``gram`` codes, built by joining shorter runs."""
    hashes, size, base = codes.astype(np.uint64) + np.uint64(1), 1, _BASE
    done, done_size = None, 0
    while True:
        if gram & size:
            if done is None:
                done, done_size = hashes, size
            else:
                n = len(codes) - done_size - size + 1
                done = done[:n] * np.uint64(base) + hashes[done_size:done_size + n]
                done_size += size
        if done_size == gram:
            break
        hashes = hashes[:-size] * np.uint64(base) + hashes[size:]
        size, base = 2 * size, base * base % (1 << 64)
    done = (done ^ (done >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return done >> np.uint64(20)


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Position of the rightmost smallest hash of each window, for at most 2**20 hashes.

    Hash and position share a number, later positions counting as smaller.
    """
    if len(hashes) > _PLACES:
        raise ValueError("too many hashes at once")
    least = (hashes << np.uint64(20)) | np.arange(_PLACES - 1, _PLACES - 1 - len(hashes), -1, dtype=np.uint64)
    size = 1
    while size < window:
        step = min(size, window - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    return _PLACES - 1 - (least & np.uint64(_PLACES - 1)).astype(np.int64)


def winnow(text: str | None, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """Selected hashes of a text and their positions, in text order.

    A text shorter than ``gram`` is one run; fewer hashes than ``window`` are one
    window. Null and empty texts have no hashes. Long texts are worked off in
    slices that overlap by the guaranteed length, which selects the same hashes.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(codes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    gram = min(gram, len(codes))
    hashes, places = [], []
    for start in range(0, max(1, len(codes) - gram - window + 2), _SLICE):
        h = gram_hashes(codes[start:start + _SLICE + gram + window - 2], gram)
        at = window_minima(h, min(window, len(h)))
        at = at[np.flatnonzero(np.diff(at, prepend=-1))]
        hashes.append(h[at])
        places.append(at + start)
    place = np.concatenate(places)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return np.concatenate(hashes)[first], place[first]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared part of two fingerprints' distinct hashes, 0 to 1; two empty ones are alike."""
    a, b = np.unique(a), np.unique(b)
    either = len(a) + len(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (either - both) if either else 1.0


def fingerprints(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``marks``, an array of (hash, position), for every row of ``docs``."""
    @F.pandas_udf("array<struct<hash:long,position:long>>")
    def marks(texts: pd.Series) -> pd.Series:
        found = (winnow(t, gram, window) for t in texts)
        return pd.Series([[{"hash": h, "position": p} for h, p in zip(a.view(np.int64).tolist(), b.tolist())]
                          for a, b in found])

    return docs.select("doc_id", marks("text").alias("marks"))


def _digest(hashes: np.ndarray) -> str:
    return hashlib.sha256(hashes.tobytes()).hexdigest()[:32]


def _in_id_order(docs: DataFrame) -> DataFrame:
    """``docs`` cut into ``_range`` by ascending ``doc_id``, each with the row that follows it.

    That row has ``_ahead`` set; after the last range comes the first row again.
    The cuts are quantiles of the ids, so that ranges hold alike numbers of rows.
    """
    ids = docs.select(F.col("doc_id").cast("double").alias("id")).where("id IS NOT NULL")
    n = 8 * shuffle_partitions(docs)
    cuts = sorted(set(ids.approxQuantile("id", [i / n for i in range(1, n)], 0.2 / n)))
    ranged = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("_x"))
    if cuts:
        splits = [float("-inf"), *cuts, float("inf")]
        ranged = Bucketizer(splits=splits, inputCol="_x", outputCol="_range").transform(ranged)
    else:
        ranged = ranged.withColumn("_range", F.lit(0.0))
    ranged = ranged.select("doc_id", "text", F.col("_range").cast("int").alias("_range"))
    ends = ranged.groupBy("_range").agg(F.min("doc_id").alias("_first"))
    order = Window.orderBy("_range")  # one row for each range
    last = F.max("_range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ends = ends.select("_range", "_first", F.coalesce(F.lag("_range").over(order), last).alias("_before"))
    ahead = ranged.join(F.broadcast(ends), "_range").where(F.col("doc_id").eqNullSafe(F.col("_first")))
    return ranged.withColumn("_ahead", F.lit(False)).union(
        ahead.select("doc_id", "text", F.col("_before").alias("_range"), F.lit(True)))


def edit_sensitivity(docs: DataFrame, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """How a document's fingerprint changes when its second half is replaced.

    The last half of each text (rounded down) gives way to as many characters from
    the start of the next document by ``doc_id``, or to all of it if it is shorter.
    Returns per row the fingerprints of both texts and the likeness of the first to
    the edited text's and to the next document's. Null texts count as empty. Rows
    without ``doc_id`` come first; rows that share one are ordered by text.
    """
    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = first = None
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                text = row.text or ""
                if held and held[0] != row.range:
                    held = None
                if held is None and row.ahead:
                    continue  # a second row that could follow
                now = (row.range, row.id, text, winnow(text, gram, window)[0])
                if held:
                    out.append(compare(held, now))
                held = None if row.ahead else now
            yield pd.DataFrame(out, columns=columns)

    def compare(this: tuple, following: tuple) -> tuple:
        _, key, text, own = this
        half = len(text) // 2
        edited = text[:len(text) - half] + following[2][:half]
        changed = winnow(edited, gram, window)[0]
        return (key, len(text), hashlib.sha256(edited.encode()).hexdigest(), _digest(own), _digest(changed),
                likeness(own, changed), likeness(own, following[3]))

    columns = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    out = (_in_id_order(docs)
           .select(F.col("doc_id").cast("string").alias("id"), "text", F.col("_range").alias("range"),
                   F.col("_ahead").alias("ahead"), "doc_id")
           .repartition(shuffle_partitions(docs), "range")
           .sortWithinPartitions("range", "ahead", "doc_id", "text")
           .drop("doc_id")
           .mapInPandas(follow, "id string, n_chars long, edited_sha256 string, fingerprint string, "
                                "edited_fingerprint string, near_edited double, near_next double"))
    return out.select(F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), *columns[1:])


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, with their likeness to an edited text and to the next document."""
    return edit_sensitivity(documents(spark, root))
