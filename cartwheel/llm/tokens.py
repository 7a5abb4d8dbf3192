"""Token counts and ids of whole texts, computed once per distinct piece of text.

A tokenizer that splits at white space and drops it treats every part between
white space on its own, special strings included. So each distinct part is
tokenized once, and a document's tokens follow from how often its parts occur.
"""

from __future__ import annotations

import os
import re
import struct
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm.common import documents

MAX_TOKENS = 2048
# Distinct parts that a task remembers; beyond it, it drops the older half, which costs time but changes nothing.
REMEMBERED = 200_000


def tokenizer_json(path: str) -> str:
    """The definition of a tokenizer, to be sent to the tasks.

    Raises ValueError when its tokens depend on what stands across white space.
    """
    with open(path, encoding="utf-8") as f:
        text = f.read()
    t = Tokenizer.from_str(text)
    ids = lambda s: t.encode(s, add_special_tokens=False).ids
    if ids("one  two\nthree ") != ids("one") + ids("two") + ids("three"):
        raise ValueError("the tokenizer must drop white space and split at it")
    return text


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# A run of Latin letters, and ASCII marks after it but for the apostrophe.
_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)").fullmatch
_SAMPLES = ["word", "Word", "Ärger.,", "été!", "aßÿ)", "WORDS;"]


class PartTokens:
    """Ids of the parts between white space, as bytes of four to an id.

    Most parts are a word and marks. Where the tokenizer takes the two apart, the
    word goes straight to its model, which spares the steps that only matter to other text.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.octets = [struct.pack("<I", i) for i in range(self.tokenizer.get_vocab_size())]
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        split = self.tokenizer.pre_tokenizer
        letters = [c for c in map(chr, range(ord("a"), 256)) if c.isalpha() and c == c.lower()]
        # How the model spells each letter.
        self.spelling = {ord(c): "".join(x for x, _ in split.pre_tokenize_str(c)) for c in letters} if split else {}
        self.direct = all(self._part(x.encode()) == self._text(x) for x in _SAMPLES) if split else False
        self.known.clear()

    direct = True

    def end_task(self) -> None:
        """Leave an idle worker with half of what it may remember, for its next task."""
        self.known, self.older = {}, max(self.known, self.older, key=len)

    def _text(self, text: str) -> bytes:
        return b"".join([self.octets[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def _word(self, word: str) -> bytes:
        return self._plain_word(word if word.isascii() else word.translate(self.spelling))

    def _plain_word(self, word: str) -> bytes:
        octets = self.octets
        return b"".join([octets[t.id] for t in self.model.tokenize(word)])

    def _piece(self, text: str, tokenize: Callable[[str], bytes]) -> bytes:
        key = text.encode()
        ids = self.known.get(key) or self.older.get(key) or tokenize(text)
        self.known[key] = ids
        return ids

    def _part(self, part: bytes) -> bytes:
        text = part.decode()
        found = _WORD(text) if self.direct else None
        if not found:
            return self._text(text)
        word, marks = found.groups()
        ids = self._piece(word.lower(), self._word)
        return ids + self._piece(marks, self._text) if marks else ids

    def learn(self, parts: Collection[bytes]) -> dict[bytes, bytes]:
        """The ids of at least these parts. Those not met for long are forgotten."""
        if len(self.known) + len(parts) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
        known, older, direct = self.known, self.older, self.direct
        for p in [p for p in parts if p not in known]:
            ids = older.get(p)
            if ids is None:
                ids = self._plain_word(p.decode()) if direct and p.isalpha() and p.islower() else self._part(p)
            known[p] = ids
        return known


@lru_cache(maxsize=1)
def part_tokens(definition: str) -> PartTokens:
    """This worker's tokenizer, which later tasks go on using."""
    return PartTokens(definition)


def token_counts(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    A task tokenizes each distinct part once and remembers its ids, up to a fixed
    number of parts. Looked up for the part frequencies of each document, they
    give its count. Null and empty texts have 0 bytes and tokens. Repeated rows
    are counted one by one.
    """
    @F.pandas_udf("n_bytes long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parts = part_tokens(definition)
        for batch in batches:
            sizes, totals = [], []
            for text in batch:
                raw = (text or "").encode()
                frequency = Counter(raw.split())
                each = parts.learn(frequency.keys())
                sizes.append(len(raw))
                totals.append(sum(n * len(each[p]) for p, n in frequency.items()) // 4)
            yield pd.DataFrame({"n_bytes": sizes, "n_tokens": totals})
        parts.end_task()

    return docs.select("doc_id", count("text").alias("c")).select("doc_id", "c.*")


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None,
                          max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's window."""
    counts = token_counts(documents(spark, root), tokenizer_json(tokenizer or default_tokenizer()))
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)
