import hashlib
import random

import numpy as np
import pytest

from cartwheel.llm import vectors

SCHEMA = "vec_id long, embedding array<double>, label int, code string"


def brute_force(rows, parts, entries, rounds):
    """Codes, errors and entries by the definition, in Python integers."""
    kept = sorted((i, [int(np.floor(256 * x)) for x in v]) for i, v in rows)
    width = len(kept[0][1]) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept}
    books = [[cut[i][p] for i, _ in kept[:entries]] for p in range(parts)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), n) for n, e in enumerate(books[p]))

    for _ in range(rounds):
        for p in range(parts):
            own = {}
            for x in cut.values():
                own.setdefault(nearest(p, x[p])[1], []).append(x[p])
            books[p] = [[sum(c) // len(own[n]) for c in zip(*own[n])] if n in own else e for n, e in enumerate(books[p])]
    found = {i: [nearest(p, x[p]) for p in range(parts)] for i, x in cut.items()}
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def made_up(n, width, spread=1.0, seed=3):
    r = random.Random(seed)
    centres = [[r.gauss(0, spread) for _ in range(width)] for _ in range(9)]
    return [(i * 7 % 1009, [c + r.gauss(0, spread / 5) for c in r.choice(centres)]) for i in range(n)]


@pytest.mark.parametrize("spread", [0.3, 5000.0])
def test_same_as_plain_integers(spark, monkeypatch, spread):
    monkeypatch.setattr(vectors, "PARTS_PER_ROW", 5)
    monkeypatch.setattr(vectors, "VECTORS_PER_GROUP", 50)
    rows = made_up(400, 12, spread)
    df = spark.createDataFrame([(i, v, None, "x") for i, v in rows], SCHEMA).repartition(5)
    out, books = vectors.compress(df, "vec_id", "embedding", parts=4, entries=16, rounds=3)
    codes, entries = brute_force(rows, 4, 16, 3)
    assert books.tolist() == entries
    assert {r.vec_id: (r.code, r.error) for r in out.collect()} == codes


def test_one_vector_in_most_rows(spark):
    rows = made_up(60, 4) + [(2000 + i, [0.5, 0.25, -1.0, 0.0]) for i in range(300)]
    df = spark.createDataFrame([(i, v, 1, None) for i, v in rows], SCHEMA)
    out, _ = vectors.compress(df, "vec_id", "embedding", parts=2, entries=8, rounds=2)
    assert {r.vec_id: (r.code, r.error) for r in out.collect()} == brute_force(rows, 2, 8, 2)[0]


def test_odd_vectors(spark):
    good = [(i, [i / 10, 1.0]) for i in range(3)]
    odd = [(10, None), (11, [1.0, None]), (12, [float("nan"), 1.0]), (13, [float("-inf"), 1.0]), (14, [1.0]), (None, [0.5, 1.0])]
    df = spark.createDataFrame([(i, v, None, None) for i, v in [*good, good[0], *odd]], SCHEMA)
    out, books = vectors.compress(df, "vec_id", "embedding", parts=2, entries=64)
    assert out.columns == ["vec_id", "embedding", "label", "code", "error"]
    assert sorted((r.vec_id is None, r.vec_id or 0) for r in out.collect()) == [(False, i) for i in (0, 0, 1, 2)] + [(True, 0)]
    assert books.shape == (2, 5, 1)
    assert vectors.compress(df.where("false"), "vec_id", "embedding")[0].count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        vectors.compress(df, "vec_id", "embedding", parts=3)


def test_embedding_codes(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    out = vectors.embedding_codes(spark, sf001).collect()
    codes, books = brute_force([(r.vec_id, r.embedding) for r in rows], 16, 64, 2)
    assert {r.vec_id: (r.code, r.error) for r in out} == codes
    label = {r.vec_id: r.label for r in rows}
    sums = {}
    for r in out:
        sums[label[r.vec_id]] = sums.get(label[r.vec_id], 0) + r.error
    assert all(r.label_error == sums[label[r.vec_id]] for r in out)
    text = ",".join(str(x) for book in books for e in book for x in e)
    assert {r.codebooks_sha256 for r in out} == {hashlib.sha256(text.encode()).hexdigest()}
