import re

import pytest

from cartwheel.llm import mixing
from cartwheel.llm.common import documents

SCHEMA = "doc_id long, source string, size long, taken string"


def targets(sizes, weights=(5, 2, 1), repeats=3):
    """Shares by weight, the excess of full sources shared again until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    budget, full = sum(sizes.values()), {}
    while True:
        rest = {s: w for s, w in weight.items() if s not in full}
        level = (budget - sum(full.values())) / sum(rest.values()) if rest else 0
        above = {s: repeats * sizes[s] for s, w in rest.items() if w * level > repeats * sizes[s]}
        if not above:
            return full | {s: w * level for s, w in rest.items()}
        full |= above


def check(rows, mixed):
    """Targets, words taken and places in the mix are what they should be."""
    sizes = {}
    for _, source, size, *_ in rows:
        sizes[source] = sizes.get(source, 0) + max(size or 0, 0)
    want = targets(sizes)
    out = mixed.collect()
    assert sorted((r.doc for r in out), key=repr) == sorted(map(tuple, rows), key=repr)
    for source, size in sizes.items():
        own = [r for r in out if r.doc.source == source]
        assert {r.source_size for r in own} == {size}
        assert all(r.target == pytest.approx(want[source]) for r in own)
        assert abs(sum(r.taken for r in own) - want[source]) <= 1
    assert all(r.taken == sum(c.words for c in r.copies) <= 3 * r.size for r in out)
    places = sorted(c for r in out for c in r.copies)
    ends = [0, *(c.position + c.words for c in places)]
    assert [c.position for c in places] == ends[:-1]
    return out


def test_sources_reach_their_targets(spark):
    rows = [(i, "abcd"[min(i % 11, 3)], (i * 37) % 90, "own") for i in range(800)]
    rows += [(1000 + i, "Z", 7, None) for i in range(3)] + [(2000, "é", 4_000, None)]
    check(rows, mixing.mix(spark.createDataFrame(rows, SCHEMA)))


def test_order_spreads_every_source_over_the_mix(spark):
    rows = [(i, "ab"[i % 3 == 0], 10, None) for i in range(3000)]
    mixed = mixing.mix(spark.createDataFrame(rows, SCHEMA))
    order = [r.doc.source for r in mixing.in_order(mixed).collect()]
    share = order.count("a") / len(order)
    for at in range(0, len(order) - 100, 100):
        assert order[at:at + 100].count("a") == pytest.approx(100 * share, abs=2)


def test_reruns_agree_whatever_the_partitions(spark):
    df = spark.createDataFrame([(i, "abc"[i % 3], i % 17, None) for i in range(500)], SCHEMA)
    first, second = (sorted(mixing.mix(d).collect(), key=repr) for d in (df, df.repartition(7)))
    assert first == second


def test_budget_cuts_the_mix(spark):
    df = spark.createDataFrame([(i, "ab"[i % 2], 10, None) for i in range(100)], SCHEMA)
    out = mixing.mix(df, budget=137).collect()
    assert 136 <= sum(r.taken for r in out) <= 137 and len(out) == 100


def test_odd_rows(spark):
    rows = [(1, None, 5, None), (1, None, 5, None), (None, "a", 9, None), (None, None, 9, None), (2, "a", None, None),
            (3, "b", 0, None), (4, "", 3, None), (5, "a", -4, None)]
    check(rows, mixing.mix(spark.createDataFrame(rows, SCHEMA)))
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    assert all(r.taken == 0 for r in mixing.mix(spark.createDataFrame([(1, "a", 0, None)], SCHEMA)).collect())


def test_document_mix(spark, sf001):
    out = {r.doc_id: r for r in mixing.document_mix(spark, sf001).collect()}
    docs = documents(spark, sf001).collect()
    assert {d.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for d in docs} == {i: r["size"] for i, r in out.items()}
    sizes = {s: sum(out[d.doc_id]["size"] for d in docs if d.source == s) for s in {d.source for d in docs}}
    want = targets(sizes)
    for d in docs:
        assert out[d.doc_id].source_size == sizes[d.source] and out[d.doc_id].target == pytest.approx(want[d.source])
        assert out[d.doc_id].taken <= 3 * out[d.doc_id]["size"]
    for s, target in want.items():
        assert abs(sum(out[d.doc_id].taken for d in docs if d.source == s) - target) <= 1
