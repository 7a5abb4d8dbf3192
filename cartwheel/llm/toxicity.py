"""Toxicity scores from a learned lexicon that also catches misspelled terms.

Labelled texts tell which words, or which beginnings of words, occur in toxic
texts and hardly elsewhere. These terms form a trie. The Levenshtein automaton
of the terms runs over the trie, so a word is compared with all terms at once
and given up as soon as none is within reach. The words around a match decide
how much it counts: a term that is quoted or reported weighs less than one that
is used.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.common import documents
from cartwheel.sources.tables import read_table

# Labelled rows to learn from, about; a bound for the model only, every row is scored.
TRAINING_ROWS = 20_000
MAX_TERMS = 5_000
_SHORTEST = 4
_DOUBT = 6
_REMEMBERED = 150_000
_EDGE = "".join(map(chr, range(33, 48))) + ":;<=>?[\\]^_`{|}~«»„“”‘’¿¡…"
_OPEN, _CLOSE = tuple("\"'«„“‘"), tuple("\"'»“”’")
_REPORTING = {"said", "says", "saying", "called", "wrote", "written", "word", "words", "term", "quote", "quoted"}
_QUOTED, _REPORTED = 0.3, 0.5
_AROUND = 6


class Term(NamedTuple):
    text: str
    stem: bool  # matches every word that begins with it
    exact: float  # chance that a text with it is toxic
    near: float  # the same for words that are nearly it


def _edits(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class Automaton:
    """Finds the nearest term of a word, within the edits that the term's length allows.

    A state holds the trie nodes that can be reached, each with its number of
    edits; states and steps are built when first needed.
    """

    def __init__(self, terms: list[Term]):
        self.terms = terms
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[list[int]] = [[]]
        self.allowed = [0]
        for i, term in enumerate(terms):
            node = 0
            for c in (*term.text, None):
                self.allowed[node] = max(self.allowed[node], _edits(term.text))
                if c is None:
                    self.ends[node].append(i)
                elif c in self.children[node]:
                    node = self.children[node][c]
                else:
                    self.children[node][c] = node = len(self.children)
                    self.children.append({})
                    self.ends.append([])
                    self.allowed.append(0)
        self.ids: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.steps: list[dict[str, int]] = []
        self.start = self._state({0: 0}, None)
        self.known: dict[str, tuple[int, int] | None] = {}

    def _state(self, nodes: dict[int, int], best: tuple[int, int] | None) -> int:
        todo = list(nodes)
        while todo:  # letters that the word lacks
            node = todo.pop()
            for child in self.children[node].values():
                e = nodes[node] + 1
                if e <= self.allowed[child] and e < nodes.get(child, 99):
                    nodes[child] = e
                    todo.append(child)
        for node, e in nodes.items():
            for i in self.ends[node]:
                if self.terms[i].stem and e <= _edits(self.terms[i].text):
                    best = min(best or (99, 0), (e, i))
        key = (tuple(sorted(nodes.items())), best)
        if key not in self.ids:
            self.ids[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
        return self.ids[key]

    def _step(self, state: int, c: str) -> int:
        nodes, best = self.states[state]
        reached: dict[int, int] = {}
        for node, e in nodes:
            ways = [(child, e + (letter != c)) for letter, child in self.children[node].items()] + [(node, e + 1)]
            for to, cost in ways:
                if cost <= self.allowed[to] and cost < reached.get(to, 99):
                    reached[to] = cost
        self.steps[state][c] = found = self._state(reached, best)
        return found

    def match(self, word: str) -> tuple[int, int] | None:
        """(edits, number) of the nearest term; punctuation around the word is ignored."""
        if word in self.known:
            return self.known[word]
        state = self.start
        for c in word.strip(_EDGE):
            state = self.steps[state].get(c, -1) if c in self.steps[state] else self._step(state, c)
            if not self.states[state][0]:
                break
        nodes, best = self.states[state]
        for node, e in nodes:
            for i in self.ends[node]:
                if e <= _edits(self.terms[i].text):
                    best = min(best or (99, 0), (e, i))
        if len(self.known) >= _REMEMBERED:
            self.known.clear()
        if len(self.states) >= _REMEMBERED:
            self.ids, self.states, self.steps = {}, [], []
            self.start = self._state({0: 0}, None)
        self.known[word] = best
        return best


def _weight(words: list[str], at: int) -> float:
    """How much a term counts in its context: quotations and reports less than use."""
    before, after = words[max(0, at - _AROUND):at + 1], words[at:at + _AROUND + 1]
    opened = [i for i, w in enumerate(before) if w.startswith(_OPEN)]
    closed = any(w.rstrip(".,;:!?").endswith(_CLOSE) for w in before[opened[-1]:-1]) if opened else True
    if not closed and any(w.rstrip(".,;:!?").endswith(_CLOSE) for w in after):
        return _QUOTED
    return _REPORTED if _REPORTING & {w.strip(_EDGE) for w in before[:-1]} else 1.0


def score_text(text: str | None, automaton: Automaton, base: float) -> float:
    """Chance that the text is toxic: that of its terms together, or ``base`` without any."""
    words = (text or "").lower().split()
    found = {w: m for w in set(words) if (m := automaton.match(w))}
    clean = 1 - base
    if found:
        for i, w in enumerate(words):
            if w in found:
                edits, term = found[w]
                t = automaton.terms[term]
                clean *= 1 - _weight(words, i) * (t.near if edits else t.exact)
    return 1 - clean


def _terms(rows: list, support: int) -> list[tuple[str, bool, int, int]]:
    """The shortest beginnings that mark toxic texts, made longer while that loses hardly any text.

    ``rows`` are beginnings of words with their toxic and clean texts; whole words end with a blank.
    """
    counts = {r["start"]: (r["toxic"], r["clean"]) for r in rows}
    longer: dict[str, list[str]] = {}
    for s in counts:
        longer.setdefault(s[:-1], []).append(s)
    found = []
    for s in sorted(counts):
        if s[:-1] in counts:
            continue
        while more := [x for x in longer.get(s, []) if counts[x][0] >= 0.8 * counts[s][0]]:
            s = max(more, key=lambda x: counts[x][0])
        if len(s.strip()) >= _SHORTEST and counts[s][0] >= support:
            found.append((s.strip(), not s.endswith(" "), *counts[s]))
    return found


def learn_terms(labelled: DataFrame) -> list[Term]:
    """Terms that mark toxic texts, from a table of ``text`` and ``toxic`` (0 or 1)."""
    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({w.strip(_EDGE) for w in (t or "").lower().split()} - {""}) for t in texts])

    each = (labelled.select(F.explode(words("text")).alias("word"), "toxic").groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).persist())
    try:
        toxic, rate = labelled.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.avg("toxic"), F.lit(0.0))).first()
        support = max(3, toxic // 250)
        whole = F.concat("word", F.lit(" "))
        ends = F.sequence(F.lit(_SHORTEST - 1), F.greatest(F.length(whole), F.lit(_SHORTEST - 1)))
        starts = (each.select(F.explode(F.transform(ends, lambda n: F.substring(whole, F.lit(1), n))).alias("start"),
                              "toxic", "clean")
                  .groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
                  .where((F.col("toxic") >= support) & (F.col("clean") <= 0.02 * F.col("toxic"))))
        found = _terms(starts.orderBy(F.desc("toxic"), "start").limit(MAX_TERMS * 4).collect(), support)
        found = sorted(found, key=lambda t: (-t[2], t[0]))[:MAX_TERMS]
        # Few texts are weak evidence: the chance starts from the common rate.
        terms = [Term(text, stem, (t + _DOUBT * rate) / (t + c + _DOUBT), 0.0) for text, stem, t, c in found]
        if not terms:
            return []

        def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            automaton = Automaton(terms)
            for b in batches:
                match = [automaton.match(w) for w in b["word"]]
                b["term"] = [m[1] if m and m[0] else -1 for m in match]
                yield b[b["term"] >= 0][["term", "toxic", "clean"]]

        seen = {r["term"]: r for r in each.select("word", "toxic", "clean").mapInPandas(
            near, "term int, toxic long, clean long").groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect()}
        def chance(i: int, term: Term) -> float:
            """0.7 for misspellings never seen; 0 where most are harmless words or the term itself is doubtful."""
            t, c = (seen[i]["toxic"], seen[i]["clean"]) if i in seen else (0, 0)
            near = (t + 1.4) / (t + c + 2)
            return near if near >= 0.5 and term.exact >= 0.8 else 0.0

        return [t._replace(near=chance(i, t)) for i, t in enumerate(terms)]
    finally:
        each.unpersist()


def held_out() -> Column:
    """Whether a document is kept for testing: a fifth of all, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learn_from(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> list[Term]:
    """Terms learned from the labelled documents that are not held out, about ``rows`` of them at most."""
    usable = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic")))
    n = usable.count()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, rows / max(n, 1)))
    return learn_terms(docs.select("doc_id", "text").join(F.broadcast(usable.where(part)), "doc_id"))


def with_score(docs: DataFrame, terms: list[Term], base: float = 0.02, name: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 as column ``name``; null and empty texts have the score ``base``."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = Automaton(terms)
        for texts in batches:
            yield pd.Series([score_text(t, automaton, base) for t in texts], dtype="float64")

    return docs.withColumn(name, score("text"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and decision of every document; a fifth of the labels is left for testing."""
    docs = documents(spark, root)
    scored = with_score(docs.select("doc_id", "text"), learn_from(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
