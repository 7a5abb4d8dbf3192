import math
import re
import string
from collections import Counter

from cartwheel.llm import search
from helpers import odd_table, table, words

ITEMS = "item_id long, text string"


def brute_force(docs, items, k):
    """The ten best documents for each item by the formula, from plain Python."""
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))

    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts:
            if c:
                m = 10 + 90 * c.total() * n_docs // total
                score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                            * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
                if score > 0:
                    scored.append((-score, 2 ** 63 if i is None else i, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


def found(spark, docs, items, k=10):
    rows = search.search(docs, spark.createDataFrame(items, ITEMS), k).collect()
    return sorted(map(tuple, rows), key=repr)


def test_same_as_scoring_every_pair(spark):
    vocabulary = words(1, 60)
    texts = [" ".join(vocabulary[(i * j + j * j) % (7 + i % 53)] for j in range(i % 40)) for i in range(300)]
    texts += ["Same TEXT again, É é"] * 25
    items = [(i, " ".join(words(1, 60)[i:i + 9]).upper() + "; again-É") for i in range(12)] + [(50, "nothingofthis"), (51, None)]
    docs = list(enumerate(texts))
    assert found(spark, table(spark, docs), items) == brute_force(docs, items, 10)


def test_items_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(search, "PAIRS_PER_BLOCK", 7)
    monkeypatch.setattr(search, "CELLS", 5)
    docs = [(i, " ".join(words(i % 9, 12))) for i in range(40)]
    items = [(i, " ".join(words(i, 5))) for i in range(8)]
    assert found(spark, table(spark, docs), items, 3) == brute_force(docs, items, 3)


def test_odd_rows(spark):
    docs = odd_table(spark)
    items = [(1, "one two"), (2, "no id here ok"), (3, ""), (4, "漢字 ok ok")]
    want = brute_force([(r.doc_id, r.text) for r in docs.collect()], items, 10)
    assert found(spark, docs, items) == want
    assert [r[:3] for r in want if r[0] == 1][:2] == [(1, 1, 1), (1, 2, 1)]
    assert found(spark, docs.where("false"), items) == []
    assert found(spark, docs, []) == []


def test_items_that_share_an_id_are_one(spark):
    docs = table(spark, ["red fox", "blue fox", "red hen"])
    both = found(spark, docs, [(1, "red"), (1, "fox"), (1, "fox")])
    assert both == found(spark, docs, [(1, "red fox")])


def test_benchmark_search(spark, sf001):
    out = search.benchmark_search(spark, sf001)
    assert out.columns == ["item_id", "rank", "doc_id", "score"]
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    assert sorted(map(tuple, out.collect()), key=repr) == brute_force(docs, items, 10)
