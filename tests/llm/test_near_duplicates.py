import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from helpers import odd_table, table, words

from cartwheel.llm import components, paragraphs, simhash


def plain_fingerprint(text):
    w = [x for x in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\x0b", " ").split()]
    grams = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or ([" ".join(w)] if w else [])
    h = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def test_fingerprint_equals_plain_count():
    for text in (None, "", "A b", "a b c d", " ".join(words(1, 500)), "ÉÀ x\ny É"):
        assert simhash.fingerprint(text) % (1 << 64) == plain_fingerprint(text)


def test_groups_equal_brute_force(spark):
    texts = []
    for k in range(25):
        base = words(k, 150)
        for j in range(6):
            w = list(base)
            w[j * 7] = f"edit{j}"
            texts.append(" ".join(w if j else base))
    docs = table(spark, [*texts, *texts[:3], "", None, " "])
    rows = docs.select("doc_id", "text").collect()
    prints = {r.doc_id: plain_fingerprint(r.text) for r in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = smallest_reachable(prints, links)
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.groups(docs).collect()}
    assert got == {i: (prints[i], want[i]) for i in prints}
    assert len(set(want.values())) < len(want)


@pytest.mark.parametrize("distance", [1, 2])
def test_every_close_pair_is_linked(spark, distance):
    r = random.Random(3)
    prints = {r.getrandbits(64) for _ in range(50)}
    for p in list(prints):
        for _ in range(4):
            prints.add(p ^ sum(1 << b for b in r.sample(range(64), r.randint(1, 4))))
    signed = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    df = spark.createDataFrame(signed, "fingerprint long")
    found = [tuple(x) for x in simhash.links(df, distance).collect()]
    near = [(a, b) for (a,), (b,) in combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= distance]
    nodes = [s[0] for s in signed]
    assert smallest_reachable(nodes, found) == smallest_reachable(nodes, near)


def test_one_document_of_each_group_stays(spark):
    text = " ".join(words(1, 60))
    docs = table(spark, [text, " ".join(words(2, 60)), text, text])
    assert sorted(r.doc_id for r in simhash.without_near_duplicates(docs).collect()) == [0, 1]


def test_near_duplicates_of_odd_rows(spark):
    docs = odd_table(spark).withColumnRenamed("source", "fingerprint")
    groups = simhash.groups(docs).collect()
    assert len(groups) == docs.count()
    assert {r.component_id for r in groups if r.fingerprint == 0} == {5}
    left = simhash.without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect())[1] == 2
    assert simhash.without_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3)]
    found = {r.vertex: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_repeated_paragraphs_are_found_and_the_first_stays(spark):
    same, base = " ".join(words(1, 60)), words(2, 80)
    near = " ".join(base[:40] + ["changed"] + base[41:])
    docs = table(spark, [f"Title\n{same}", f"{' '.join(words(3, 60))}\n{same}\n{' '.join(base)}", near, "Title", None, ""])
    found = {r.doc_id: (r.repeated, r.removed) for r in paragraphs.repeated_paragraphs(docs).collect()}
    assert found == {0: ([1], []), 1: ([1, 2], [1]), 2: ([0], [0]), 3: ([], []), 4: ([], []), 5: ([], [])}


def test_paragraph_recall_against_all_pairs(spark):
    r = random.Random(5)
    texts = []
    for k in range(60):
        base = words(k, 120)
        texts.append(" ".join(base))
        for _ in range(3):
            w = list(base)
            for i in r.sample(range(120), r.randint(1, 3)):
                w[i] = "x" + w[i]
            texts.append(" ".join(w))
    sets = [paragraphs.shingles(t) for t in texts]
    pairs = [(i, j) for i, j in combinations(range(len(texts)), 2)
             if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    want = smallest_reachable(range(len(texts)), pairs)
    df = spark.createDataFrame(list(enumerate(texts)), "mark long, paragraph string")
    got = {x.vertex: x.component for x in paragraphs.similar_paragraphs(df).collect()}
    right = sum(got.get(i, i) == want[i] for i in want)
    assert right >= 0.98 * len(want)


def test_short_paragraphs_are_told_from_passages(spark, tmp_path):
    passage = " ".join(words(4, 20))
    docs = table(spark, ["Title\n\nsee the notes on page nine", f"see the notes on page nine\n \nTitle\n{passage}",
                         f"title\n\n \n{passage}"])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.repeated, r.removed, r.short_repeated, r.n_repeated, r.n_short_repeated)
             for r in paragraphs.document_paragraphs(spark, str(tmp_path)).collect()}
    assert found == {0: ([], [], [0, 2], 0, 2), 1: ([3], [], [0, 2], 1, 2), 2: ([3], [3], [], 1, 0)}


def test_links_within_one_template_are_found(spark, monkeypatch):
    monkeypatch.setattr(paragraphs, "BLOCK", 700)
    template, texts = words(1, 100), []
    for k in range(1500):
        notice = template[:80] + words(k + 10, 12) + template[80:]
        edited = [*notice[:40], f"edit{k}", *notice[41:-8], f"other{k}", *notice[-7:]]
        texts += [" ".join(notice), " ".join(edited)] if k % 2 else [" ".join(notice)]
    df = spark.createDataFrame(list(enumerate(texts)), "mark long, paragraph string")
    got = {x.vertex: x.component for x in paragraphs.similar_paragraphs(df).collect()}
    sets = [paragraphs.shingles(t) for t in texts]
    alike = lambda i, j: len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])
    twins = [i for i in range(len(texts) - 1) if alike(i, i + 1)]
    assert len(twins) == 750 and not any(alike(0, j) for j in range(1, len(texts)))
    assert sum(got.get(i, i) == got.get(i + 1, i + 1) for i in twins) >= 0.998 * len(twins)
    assert len(set(got.values())) >= 0.998 * len(twins)


def test_paragraphs_of_odd_rows(spark):
    docs = odd_table(spark)
    assert paragraphs.repeated_paragraphs(docs).count() == docs.count()
    assert paragraphs.repeated_paragraphs(docs.limit(0)).count() == 0
