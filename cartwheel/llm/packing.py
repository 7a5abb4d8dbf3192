"""Packing of documents into sequences of equal length, related texts side by side.

Documents are dealt into shards. Each shard has an inverted index of its texts
with BM25 weights, whose word statistics come from the whole corpus. A sequence
starts from an unused document and takes the unused documents that the index
ranks nearest to it until its window is full; the one that does not fit goes on
in the next sequence. So only the end of a shard leaves a gap, which sequences of
powers of two fill.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Collection, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import documents, row_key, shuffle_partitions
from cartwheel.llm.tokens import default_tokenizer, part_tokens, tokenizer_json

LENGTH = 4096
END_ID = 2
# Tokens that one index holds, which bounds a task's memory.
SHARD_TOKENS = 8_000_000
# Words are counted in so many classes, by checksum, so that corpus statistics have a fixed size.
CLASSES = 1 << 18
# A search goes through the seed's words by so many at a time, rarest first, until its window is full.
QUERY_WORDS = 24
_K1, _B = 1.2, 0.75


def word_classes(frequency: Collection[bytes]) -> np.ndarray:
    """The class of each distinct word."""
    return np.fromiter(map(zlib.crc32, frequency), np.int64, len(frequency)) & (CLASSES - 1)


def word_statistics(docs: DataFrame) -> tuple[np.ndarray, float]:
    """The inverse document frequency of each word class, and the mean number of words of a document."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, words, n, found = np.zeros(CLASSES, np.int64), 0, 0, []
        for batch in batches:
            for text in batch["text"]:
                all_words = (text or "").encode().split()
                found.append(word_classes(set(all_words)))
                words += len(all_words)
                if len(found) == 1000:
                    holding += np.bincount(np.concatenate(found), minlength=CLASSES)
                    found.clear()
            n += len(batch)
        holding += np.bincount(np.concatenate([*found, np.empty(0, np.int64)]), minlength=CLASSES)
        yield pd.DataFrame({"docs": [n], "words": [words], "holding": [holding.astype("<i4").tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, words, n = np.zeros(CLASSES, np.int64), 0, 0
        for batch in batches:
            for row in batch.itertuples():
                total += np.frombuffer(row.holding, "<i4")
                words += row.words
                n += row.docs
        yield pd.DataFrame({"docs": [n], "words": [words], "holding": [total.astype("<i4").tobytes()]})

    kind = "docs long, words long, holding binary"
    parts = docs.select("text").mapInPandas(count, kind)
    rows = parts.repartition(8).mapInPandas(merge, kind).collect()  # eight rows of fixed size
    holding = sum((np.frombuffer(r["holding"], "<i4").astype(np.float64) for r in rows), np.zeros(CLASSES))
    n = sum(r["docs"] for r in rows)
    return np.log1p((n - holding + 0.5) / (holding + 0.5)), sum(r["words"] for r in rows) / max(n, 1)


class Shard:
    """An inverted index of some documents, which gives each document once."""

    def __init__(self, frequencies: list[tuple[np.ndarray, np.ndarray]], idf: np.ndarray, mean_words: float):
        self.used = np.zeros(len(frequencies), bool)
        self.turn = 0
        self.idf, self.classes = idf, [c for c, _ in frequencies]
        sizes = [len(c) for c in self.classes]
        words = np.array([times.sum() for _, times in frequencies], np.float32)
        norm = np.repeat(_K1 * (1 - _B + _B * words / max(mean_words, 1)), sizes)
        classes = np.concatenate(self.classes)
        times = np.concatenate([times for _, times in frequencies]).astype(np.float32)
        weights = idf[classes] * times * (_K1 + 1) / (times + norm)
        # Sorting class and place as one number is faster than sorting places by class.
        order = np.sort(classes << 32 | np.arange(len(classes)))
        self.start = np.searchsorted(order, np.arange(CLASSES + 1) << 32)
        order &= 0xFFFFFFFF
        self.owner = np.repeat(np.arange(len(frequencies), dtype=np.int32), sizes)[order]
        self.weight = weights[order]

    def neighbours(self, seed: int) -> Iterator[int]:
        """Every unused document that shares a word with the seed.

        Those that share its rarest words come first, best first, then those that only
        share the next ones, and so on. Words that no other document has are passed over.
        """
        classes = np.unique(self.classes[seed])
        classes = classes[self.start[classes + 1] - self.start[classes] > 1]
        classes = classes[np.argsort(-self.idf[classes], kind="stable")]
        for at in range(0, len(classes), QUERY_WORDS):
            spans = [slice(self.start[c], self.start[c + 1]) for c in classes[at:at + QUERY_WORDS]]
            scores = np.bincount(np.concatenate([self.owner[s] for s in spans]),
                                 np.concatenate([self.weight[s] for s in spans]), len(self.used))
            scores[self.used] = 0
            found = np.flatnonzero(scores)
            yield from found[np.argsort(-scores[found], kind="stable")].tolist()

    def take(self) -> Iterator[int]:
        """Every document: a seed, its neighbours for as long as they are asked for, and so on."""
        while True:
            while self.turn < len(self.used) and self.used[self.turn]:
                self.turn += 1
            if self.turn == len(self.used):
                return
            seed = self.turn
            self.used[seed] = True
            new_window = yield seed
            for other in self.neighbours(seed):
                if new_window:
                    break
                self.used[other] = True
                new_window = yield other


def _end_lengths(n: int) -> list[int]:
    """Powers of two that add up to ``n``, largest first."""
    return [1 << b for b in reversed(range(n.bit_length())) if n >> b & 1]


def pack(docs: DataFrame, definition: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """The pieces of all documents in sequences of ``length`` tokens.

    Each row of ``docs`` is tokenized, ``end_id`` follows, and the ids are cut into
    pieces: ``start`` and ``length`` within the document, ``offset`` within the
    sequence ``sequence_id``. ``ids`` holds a piece's ids as little-endian 32-bit
    numbers, so the pieces of a sequence, joined by ``offset``, are its tokens. Null and empty texts are just ``end_id``. Repeated rows
    are packed as often as they occur. The last tokens of a task stand in sequences
    whose lengths are powers of two, without padding.
    """
    idf, mean_words = word_statistics(docs)
    statistics = docs.sparkSession.sparkContext.broadcast((idf.astype(np.float32), mean_words))
    end = np.array([end_id], "<u4").tobytes()

    def sequences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        idf, mean_words = statistics.value
        parts = part_tokens(definition)
        names, ids, frequencies, held = [], [], [], 0
        writer = Writer(length)
        for batch in batches:
            for row in batch.itertuples():
                words = (row.text or "").encode().split()
                frequency = Counter(words)
                each = parts.learn(frequency.keys())
                ids.append(b"".join(map(each.__getitem__, words)) + end)
                names.append((row.task, row.id))
                frequencies.append((word_classes(frequency), np.fromiter(frequency.values(), np.int64, len(frequency))))
                held += len(ids[-1]) // 4
                if held >= SHARD_TOKENS:
                    yield writer.add(names, ids, Shard(frequencies, idf, mean_words))
                    names, ids, frequencies, held = [], [], [], 0
        parts.end_task()
        if ids:
            yield writer.add(names, ids, Shard(frequencies, idf, mean_words))
        yield writer.close()

    out = (docs.select(F.col("doc_id").cast("string").alias("id"), "text", *row_key())
           .repartition(shuffle_partitions(docs), "_row_id", "_row_hash").sortWithinPartitions("_row_id", "_row_hash")
           .select("id", "text", F.spark_partition_id().alias("task"))
           .mapInPandas(sequences, "id string, start long, length long, ids binary, doc_tokens long, "
                                   "sequence_id long, offset long"))
    return out.select(F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), *out.columns[1:])


class Writer:
    """Lays documents into sequences one after another; what has no full sequence yet is held back."""

    columns = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def __init__(self, length: int):
        self.length, self.sequence, self.task = length, 0, 0
        self.open: list[tuple[str | None, int, bytes, int]] = []  # id, start, ids, tokens of the document
        self.filled = 0

    def _frame(self, rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=self.columns)

    def _write(self, pieces: list[tuple[str | None, int, bytes, int]]) -> Iterator[tuple]:
        offset = 0
        for name, start, ids, total in pieces:
            n = len(ids) // 4
            yield name, start, n, ids, total, (self.task << 40) + self.sequence, offset
            offset += n
        self.sequence += 1

    def add(self, names: list[tuple[int, str | None]], ids: list[bytes], shard: Shard) -> pd.DataFrame:
        rows: list[tuple] = []
        order = shard.take()
        new_window = None
        while True:
            try:
                i = order.send(new_window)
            except StopIteration:
                return self._frame(rows)
            (self.task, name), text, start = names[i], ids[i], 0
            total, new_window = len(text) // 4, False
            while start < total:
                n = min(total - start, self.length - self.filled)
                self.open.append((name, start, text[4 * start:4 * (start + n)], total))
                start, self.filled = start + n, self.filled + n
                if self.filled == self.length:
                    rows += self._write(self.open)
                    self.open, self.filled, new_window = [], 0, True

    def close(self) -> pd.DataFrame:
        """The rest, in sequences of powers of two."""
        rows: list[tuple] = []
        for room in _end_lengths(self.filled):
            pieces = []
            while room:
                name, start, ids, total = self.open.pop(0)
                n = min(room, len(ids) // 4)
                pieces.append((name, start, ids[:4 * n], total))
                if 4 * n < len(ids):
                    self.open.insert(0, (name, start + n, ids[4 * n:], total))
                room -= n
            rows += self._write(pieces)
        self.filled = 0
        return self._frame(rows)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, with a checksum of each piece's ids."""
    pieces = pack(documents(spark, root), tokenizer_json(tokenizer or default_tokenizer()))
    return pieces.select(*[F.crc32("ids").alias("ids_crc32") if c == "ids" else F.col(c) for c in pieces.columns])
