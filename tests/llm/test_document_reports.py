"""The reports on all documents against plain Python over the same small table."""

import hashlib
import os
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from tokenizers import Tokenizer

from cartwheel.llm import decontaminate, packing, simhash, suffixes, tokens, toxicity, winnowing


def sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()}


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_token_counts(spark, sf001, texts, ids):
    out = by_id(tokens.document_token_counts(spark, sf001))
    assert {i: (r.n_bytes, r.n_tokens, r.over_limit) for i, r in out.items()} == {
        i: (len((t or "").encode()), len(ids[i]), len(ids[i]) > 2048) for i, t in texts.items()}


def test_packed_pieces(spark, sf001, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(spark, sf001).collect():
        own = [*ids[r.doc_id], 2]
        assert r.doc_tokens == len(own)
        piece = own[r.start:r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)) and len(piece) == r.length > 0
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for own, total in [*((p, len(ids[i]) + 1) for i, p in pieces.items()), *((s, None) for s in sequences.values())]:
        end = 0
        for start, length in sorted(own):
            assert start == end
            end += length
        assert end == total if total else end <= 4096


def test_repeated_strings(spark, sf001, texts):
    data, size = {i: (t or "").encode() for i, t in texts.items()}, 400
    count = Counter(hash(d[at:at + size]) for d in data.values() for at in range(len(d) - size + 1))
    out = by_id(suffixes.documents_without_repeats(spark, sf001))
    for i, d in data.items():
        gone = bytearray(len(d))
        for at in range(len(d) - size + 1):
            if count[hash(d[at:at + size])] > 1:
                gone[at:at + size] = b"\1" * size
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        r = out[i]
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == (len(d), len(d) - len(kept), spans, sha(kept))


def test_contamination(spark, sf001, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    windows = defaultdict(set)
    for item in spark.read.parquet(f"{sf001}/benchmark.parquet").collect():
        w = words(item.text)
        for at in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[at:at + 10])].add(str(item.item_id))
    sizes = {len(w) for w in windows}
    out = by_id(decontaminate.document_contamination(spark, sf001))
    for i, t in texts.items():
        w, hit, items = words(t), set(), set()
        for n in sizes:
            for at in range(len(w) - n + 1):
                if found := windows.get(tuple(w[at:at + n])):
                    hit.update(range(at, at + n))
                    items |= found
        r = out[i]
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (
            len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit))


def test_near_duplicate_groups(spark, sf001, texts):
    prints = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t))
        shingles = [" ".join(w[at:at + 3]) for at in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            low = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 2)
            changed, group[i] = changed or low < group[i], low
    out = by_id(simhash.near_duplicate_groups(spark, sf001))
    assert {i: (r.fingerprint, r.component_id) for i, r in out.items()} == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_fingerprints_of_edited_texts(spark, sf001, texts):
    out, order = by_id(winnowing.document_fingerprints(spark, sf001)), list(texts)
    for i, after in zip(order, [*order[1:], order[0]]):
        t, n = texts[i] or "", len(texts[i] or "") // 2
        r = out[i]
        assert (r.n_chars, r.edited_sha256) == (len(t), sha(t[:len(t) - n] + (texts[after] or "")[:n]))
    likeness = {name: sum(r[name] for r in out.values()) / len(out) for name in ("near_edited", "near_next")}
    assert likeness["near_edited"] > 0.2 + likeness["near_next"]
    assert len({r.fingerprint for r in out.values()}) >= 0.9 * len(set(texts.values()))


def test_toxic_documents_are_found_and_clean_ones_left_alone(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("toxic IS NOT NULL").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, root).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    n = {(r.toxic, r.predicted): r["count"] for r in rows}
    assert n[1, 1] >= 0.85 * (n[1, 1] + n.get((1, 0), 0))
    assert n.get((0, 1), 0) <= 0.02 * (n[0, 0] + n.get((0, 1), 0))
