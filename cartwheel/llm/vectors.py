"""Compression of vectors to short codes by product quantisation.

A vector is cut into equal parts, and each part is replaced by the number of the nearest
entry in the codebook of its position. Codebooks are learned by Lloyd's algorithm on
integers, so that results don't depend on the order of rows. The parts live with the entry
that they belong to: rows are partitioned by position, entry and a salt that divides popular
entries. Entries are updated from the parts that are there, and only parts that change
their entry take part in the next shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import shuffle_partitions
from cartwheel.session import stored
from cartwheel.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Components are multiplied by this and rounded down.
SCALE = 256
# Components count as this at most after scaling, so that squared distances fit 64 bits.
LIMIT = 2 ** 26
# Vectors that a task groups by entry at once, and parts of one entry that a row holds at most.
VECTORS_PER_GROUP = 50_000
PARTS_PER_ROW = 4_096
SALTS = 64

_MEMBERS = "position int, entry int, salt int, moved boolean, members binary"


def usable(vector: Column) -> Column:
    """True for a vector that isn't null and has only finite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & fine


def parts_of(vectors: pd.Series, parts: int) -> np.ndarray:
    """Scaled integer components as (vector, position, place)."""
    x = np.stack(vectors.to_numpy()).astype(np.float64) if len(vectors) else np.zeros((0, parts))
    return np.clip(np.floor(x * SCALE), -LIMIT, LIMIT).astype(np.int64).reshape(len(x), parts, x.shape[1] // parts)


def nearest(x: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``x`` its nearest entry, the first of several, and the squared distance."""
    best, distance = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
    small = max(np.abs(x).max(initial=0), np.abs(entries).max(initial=0)) ** 2 * x.shape[1] < 2 ** 50
    for at in range(0, len(x), 8_192):
        a = x[at:at + 8_192]
        if small:  # floating point is exact here, and much faster
            b = entries.astype(np.float64)
            d = (a * a).sum(1)[:, None] - 2 * (a.astype(np.float64) @ b.T) + (b * b).sum(1)
        else:
            d = ((a[:, None] - entries) ** 2).sum(2)
        best[at:at + len(a)] = d.argmin(1)
        distance[at:at + len(a)] = d.min(1)
    return best, distance


def _rows(position: int, entry: np.ndarray, x: np.ndarray, moved: bool) -> Iterator[tuple]:
    """Members of each entry as rows of bounded size, dealt over the salts."""
    order = np.argsort(entry, kind="stable")
    entry, x = entry[order], x[order].astype(np.int32)
    starts = np.flatnonzero(np.diff(entry, prepend=-1))
    salt = TaskContext.get().partitionId()
    for start, own in zip(starts, np.split(x, starts[1:])):
        for at in range(0, len(own), PARTS_PER_ROW):
            yield position, int(entry[start]), salt % SALTS, moved, own[at:at + PARTS_PER_ROW].tobytes()
            salt += 1


def _frame(rows) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["position", "entry", "salt", "moved", "members"])


def _settle(vectors: DataFrame, column: str, books: np.ndarray) -> DataFrame:
    """The parts of all vectors as members of their nearest entries."""
    def settle(batches):
        held, n = [], 0
        for batch in batches:
            held.append(parts_of(batch[column], len(books)))
            n += len(batch)
            if n >= VECTORS_PER_GROUP:
                yield from group(held)
                held, n = [], 0
        yield from group(held)

    def group(held):
        x = np.concatenate(held) if held else np.zeros((0, *books.shape[::2]), np.int64)
        for p, book in enumerate(books):
            yield _frame(_rows(p, nearest(x[:, p], book)[0], x[:, p], True))

    return vectors.select(column).mapInPandas(settle, _MEMBERS)


def _updated(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the rounded-down mean of its members; entries without any stay."""
    width = books.shape[2]

    def add(batches):
        total = np.zeros((*books.shape[:2], width + 1), np.int64)
        for batch in batches:
            for p, e, own in zip(batch["position"], batch["entry"], batch["members"]):
                x = np.frombuffer(own, np.int32).reshape(-1, width)
                total[p, e] += [len(x), *x.sum(0, dtype=np.int64)]
        p, e = np.nonzero(total[:, :, 0])
        yield pd.DataFrame({"position": p, "entry": e} | {f"s{i}": total[p, e, i] for i in range(width + 1)})

    names = [f"s{i}" for i in range(width + 1)]
    sums = members.select("position", "entry", "members").mapInPandas(
        add, "position int, entry int, " + ", ".join(f"{s} long" for s in names))
    new = books.copy()
    for p, e, n, *total in sums.groupBy("position", "entry").agg(*[F.sum(s) for s in names]).collect():  # one row an entry
        new[p, e] = np.array(total) // n
    return new


def _moved(members: DataFrame, books: np.ndarray) -> DataFrame:
    """The same members after ``books`` has changed; those with another entry now are marked ``moved``."""
    def move(batches):
        for batch in batches:
            for p, e, salt, own in zip(batch["position"], batch["entry"], batch["salt"], batch["members"]):
                x = np.frombuffer(own, np.int32).reshape(-1, books.shape[2]).astype(np.int64)
                entry = nearest(x, books[p])[0]
                stay = entry == e
                yield _frame([(p, e, salt, False, x[stay].astype(np.int32).tobytes()),
                              *_rows(p, entry[~stay], x[~stay], True)])

    return members.mapInPandas(move, _MEMBERS)


def learn_codebooks(vectors: DataFrame, order: str, column: str, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks as integers (position, entry, place), learned from usable vectors of one length.

    Entries start as the parts of the vectors that come first by ``order``, nulls last and ties
    by the vector itself; fewer vectors make fewer entries. Each round gives every part to its
    nearest entry and moves the entry to the mean of its parts, rounded down.
    """
    first = vectors.select(column).orderBy(F.asc_nulls_last(order), column).limit(entries).toPandas()[column]
    if len(first) and len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    books = np.ascontiguousarray(parts_of(first, parts).transpose(1, 0, 2))
    if not len(first):
        return books
    n = shuffle_partitions(vectors)
    members = _settle(vectors, column, books).repartition(n, "position", "entry", "salt")
    for r in range(rounds):
        members = stored(members, "vector_parts")
        books = _updated(members, books)
        if r < rounds - 1:
            now = stored(_moved(members, books), "vector_moves")
            members = now.where("NOT moved").union(now.where("moved").repartition(n, "position", "entry", "salt"))
    return books


def encode(vectors: DataFrame, column: str, books: np.ndarray) -> DataFrame:
    """``vectors`` with ``code``, two hexadecimal digits for each part's entry, and ``error``.

    ``error`` is the sum of the parts' squared distances from their entries. Columns of these
    names are replaced.
    """
    @F.pandas_udf("code string, error long")
    def coded(column: pd.Series) -> pd.DataFrame:
        x = parts_of(column, len(books))
        found = [nearest(x[:, p], book) for p, book in enumerate(books)]
        codes = np.stack([e for e, _ in found], axis=1).astype(np.uint8)
        return pd.DataFrame({"code": [c.tobytes().hex() for c in codes], "error": sum(d for _, d in found)})

    both = vectors.drop("code", "error").withColumn("_coded", coded(column))
    return both.select("*", "_coded.code", "_coded.error").drop("_coded")


def compress(vectors: DataFrame, order: str, column: str, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks that they refer to.

    Vectors that are null, have a null or non-finite component or another length than the first
    one by ``order`` are left out. Repeated rows all count. Components beyond 262,144 in either
    direction count as that. An empty table has no codes.
    """
    vectors = vectors.where(usable(F.col(column)))
    first = vectors.select(F.size(column)).orderBy(F.asc_nulls_last(order), column).first()
    vectors = vectors.where(F.size(column) == (first[0] if first else 0))
    books = learn_codebooks(vectors, order, column, parts, entries, rounds)
    return encode(vectors, column, books), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimals joined by commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """The code of each embedding, its error, and the error summed over its label."""
    codes, books = compress(read_table(spark, root, "embeddings"), "vec_id", "embedding")
    codes = stored(codes.select("vec_id", "label", "code", "error"), "vector_codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "_label")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
