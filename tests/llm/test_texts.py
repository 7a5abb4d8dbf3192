import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from helpers import odd_table, table, words
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwheel.llm import decontaminate, licenses, lines, packing, suffixes, tokens, toxicity, winnowing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TRICKY = ["<|endoftext|> it's<|startoftext|>x", "ΟΔΟΣ ΣΑΣ. Á ́b", "a\x1cb\x85c d　e", "'S 're'll 12345 !!!?",
          "İstanbul ǅ ﬁ", "\r\n\t x\x0by", "漢字 かな 🙂🙂", "<|ENDOFTEXT|> <|endoftext |>"]


def test_selected_hashes_equal_plain_winnowing():
    r = random.Random(1)
    for n in (1, 5, 16, 48, 49, 400):
        text = "".join(r.choice("ab") for _ in range(n))
        hashes, places = winnowing.winnow(text)
        gram = min(16, n)
        h = winnowing.gram_hashes(np.array([ord(c) for c in text]), gram).tolist()
        w = min(33, len(h))
        want = sorted({min(range(i, i + w), key=lambda j: (h[j], -j)) for i in range(len(h) - w + 1)})
        assert places.tolist() == want and hashes.tolist() == [h[i] for i in want]


def test_shared_passages_share_a_hash_and_slices_change_nothing(monkeypatch):
    shared = "".join(random.Random(2).choices("abcdefgh ", k=48))
    a, b = (winnowing.winnow(" ".join(words(s, 900)) + shared + "end")[0] for s in (1, 2))
    assert set(a.tolist()) & set(b.tolist())
    text = " ".join(words(3, 2000))
    whole = winnowing.winnow(text)
    monkeypatch.setattr(winnowing, "_SLICE", 1000)
    assert all(np.array_equal(x, y) for x, y in zip(whole, winnowing.winnow(text)))


def test_edited_texts_follow_id_order(spark):
    texts = [" ".join(words(i, 5 + i * 7 % 60)) for i in range(70)] + ["", None, "ab"]
    ids = random.Random(1).sample(range(10_000), len(texts))
    docs = table(spark, list(zip(ids, texts))).repartition(5)
    ordered = [(i, t or "") for i, t in sorted(zip(ids, texts))]
    got = {r.doc_id: r for r in winnowing.edit_sensitivity(docs).collect()}
    assert len(got) == len(texts)
    for (i, t), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(t) // 2
        assert got[i].n_chars == len(t)
        assert got[i].edited_sha256 == hashlib.sha256((t[:len(t) - half] + following[:half]).encode()).hexdigest()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1


def test_fingerprints_of_odd_rows(spark):
    docs = odd_table(spark)
    rows = winnowing.edit_sensitivity(docs).collect()
    assert len(rows) == docs.count()
    assert len({r.fingerprint for r in rows if r.n_chars == 18}) == 1
    assert winnowing.fingerprints(docs).count() == len(rows)
    assert winnowing.edit_sensitivity(docs.limit(0)).count() == 0


def test_token_counts_equal_the_library(spark):
    docs = odd_table(spark, [(100 + i, t) for i, t in enumerate(TRICKY)])
    t = Tokenizer.from_file(TOKENIZER)
    rows = docs.select("doc_id", "text").collect()
    want = sorted((str(r.doc_id), len((r.text or "").encode()), len(t.encode(r.text or "", add_special_tokens=False)))
                  for r in rows)
    got = tokens.token_counts(docs, tokens.tokenizer_json(TOKENIZER)).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == want
    assert tokens.token_counts(docs.limit(0), tokens.tokenizer_json(TOKENIZER)).count() == 0


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError):
        tokens.tokenizer_json(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_packing_holds_every_token_once(spark):
    docs = odd_table(spark, [(100 + i, " ".join(words(i, 900))) for i in range(12)] + [(50 + i, t) for i, t in enumerate(TRICKY)])
    t = Tokenizer.from_file(TOKENIZER)
    ids = defaultdict(list)
    for r in docs.collect():
        ids[r.doc_id].append(t.encode(r.text or "", add_special_tokens=False).ids + [2])
    pieces = packing.pack(docs, tokens.tokenizer_json(TOKENIZER)).collect()
    sequences, covered = defaultdict(list), defaultdict(int)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        covered[p.doc_id] += p.length
        options = [x for x in ids[p.doc_id] if len(x) == p.doc_tokens]
        assert bytes(p.ids) in {np.array(x[p.start:p.start + p.length], "<u4").tobytes() for x in options}
    assert covered == {i: sum(map(len, x)) for i, x in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 4096 and end & (end - 1) == 0
    assert packing.pack(docs.limit(0), tokens.tokenizer_json(TOKENIZER)).count() == 0


def test_packing_puts_related_documents_side_by_side():
    a, b = np.array([1, 2, 3]), np.array([7, 8, 9])
    one = np.ones(3, np.int64)
    shard = packing.Shard([(a, one), (b, one), (a, one), (b, one)], np.ones(packing.CLASSES), 3.0)
    assert list(shard.take()) == [0, 2, 1, 3]


def test_long_documents_find_every_neighbour():
    own = [np.arange(1000 * k, 1000 * k + 200) for k in range(1, 5)]
    shared = [np.append(x, common) for x, common in zip(own, [[5, 6], [7], [6], [5]])]
    idf = np.ones(packing.CLASSES)
    idf[[5, 6, 7]] = 0.1, 0.2, 0.1
    shard = packing.Shard([(x, np.ones(len(x), np.int64)) for x in shared], idf, 200.0)
    shard.used[0] = True
    assert list(shard.neighbours(0)) == [2, 3]


def plain_removal(texts, length):
    raws = [(t or "").encode() for t in texts]
    seen = defaultdict(int)
    for r in raws:
        for i in range(len(r) - length + 1):
            seen[r[i:i + length]] += 1
    out = []
    for r in raws:
        gone = bytearray(len(r))
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        out.append((len(r), sum(gone), runs, bytes(x for x, g in zip(r, gone) if not g)))
    return out


@pytest.mark.parametrize("segments", [4000, 3])
def test_repeats_equal_brute_force(spark, monkeypatch, segments):
    monkeypatch.setattr(suffixes, "SHARD_SEGMENTS", segments)
    r = random.Random(7)
    shared = " ".join(words(1, 150))
    texts = ["x" * 900, "é" * 500, shared, "", None, "short"]
    for k in range(25):
        cut, at = r.randint(0, 300), r.randint(0, 500)
        copy = shared[:at] + "#" * (k % 3) + str(k) + shared[at:]
        texts.append(" ".join(words(50 + k, 40)) + copy[cut:] + " ".join(words(90 + k, 20)))
    got = sorted((x.doc_id, x.n_bytes, x.n_removed, x.n_spans, bytes(x.left))
                 for x in suffixes.without_repeats(table(spark, texts)).collect())
    assert got == [(i, *w) for i, w in enumerate(plain_removal(texts, 400))]


def test_suffix_order_and_common_prefixes():
    r = random.Random(1)
    for n in (1, 2, 9, 60, 150):
        for letters in (b"a", b"ab\x00"):
            text = bytes(r.choice(letters) for _ in range(n))
            order = suffixes.suffix_array(np.frombuffer(text, np.uint8))
            assert order.tolist() == sorted(range(n), key=lambda i: text[i:])
            shared = suffixes.common_prefixes(np.frombuffer(text, np.uint8), order)
            for a, b in zip(order, order[1:]):
                assert shared[b] == len(os.path.commonprefix([text[a:], text[b:]]))


def test_repeats_of_odd_rows(spark):
    docs = odd_table(spark)
    assert suffixes.without_repeats(docs).count() == docs.count()
    assert suffixes.without_repeats(docs.limit(0)).count() == 0


def test_repeated_lines_stay_once(spark):
    passage = "\n".join(" ".join(words(i, 8)) for i in range(40))
    docs = table(spark, [f"first\n{passage}", f"second\n\n{passage}\nend", "no line feed", "", None, "a\nb"])
    got = {r.doc_id: r for r in lines.line_dedup(docs).collect()}
    assert got[0].text == f"first\n{passage}" and got[0].n_removed == 0
    assert got[1].n_lines == 43 and got[1].n_removed > 25
    assert got[1].text.startswith("second\n\n") and got[1].text.endswith("end")
    left = got[1].text.split("\n")
    assert left == [x for x in f"second\n\n{passage}\nend".split("\n") if x in left]
    assert (got[2].text, got[3].text, got[4].text, got[5].text) == ("no line feed", "", None, "a\nb")
    assert got[4].n_lines == 0


def test_copies_lose_every_line(spark):
    passage = "\n".join(" ".join(words(i, 8)) for i in range(1, 60))
    copy = lines.line_dedup(table(spark, [passage, passage])).where("doc_id = 1").first()
    assert copy.n_removed == 59 and copy.text == ""


def test_every_repeated_run_of_two_lines_goes(spark):
    r = random.Random(6)
    texts = ["\n".join(r.choices("abcdefghijklmnop", k=r.randint(1, 9))) for _ in range(60)] + ["a\na\na\na", "z\nz\nz"]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        own, gone = text.split("\n"), set()
        for j, pair in enumerate(zip(own, own[1:])):
            gone |= {j, j + 1} if pair in seen else set()
            seen.add(pair)
        want[i] = ("\n".join(x for j, x in enumerate(own) if j not in gone), len(own), len(gone))
    got = {x.doc_id: (x.text, x.n_lines, x.n_removed) for x in lines.line_dedup(table(spark, texts), min_letters=0).collect()}
    assert got == want


def test_brackets_and_blank_lines_of_code_stay(spark):
    code = ["int f(int x) {\n  if (x) {\n    g(x);\n  }\n}\n\n\nint a;", "void h() {\n  while (1) {\n    k();\n  }\n}\n\n\nint b;"]
    assert [r.text for r in lines.line_dedup(table(spark, code)).orderBy("doc_id").collect()] == code


def test_chunks_are_compared_by_their_bytes(spark, monkeypatch):
    monkeypatch.setattr(lines, "_marks", lambda: F.transform(F.slice(F.split("text", "\n"), 2, 99), lambda _: F.lit(7).cast("long")))
    texts = ["\n".join(" ".join(words(10 * k + i, 12)) for i in range(2)) for k in (0, 1, 0)]
    got = [r.text for r in lines.line_dedup(table(spark, texts)).orderBy("doc_id").collect()]
    assert got == [*texts[:2], ""]


def test_lines_of_odd_rows(spark):
    docs = odd_table(spark).withColumnRenamed("source", "pos")
    got = lines.line_dedup(docs)
    assert got.count() == docs.count() and got.columns == [*docs.columns, "n_lines", "n_removed"]
    assert lines.line_dedup(docs.limit(0)).count() == 0


def plain_contamination(text, items, window=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    w, hit, names = split(text), set(), set()
    for name, item in items:
        v = split(item)
        n = min(window, len(v))
        for i in range(len(v) - n + 1 if v else 0):
            for j in range(len(w) - n + 1):
                if w[j:j + n] == v[i:i + n]:
                    hit |= set(range(j, j + n))
                    names.add(name)
    return len(w), len(hit), sorted(names - {None})


@pytest.mark.parametrize("block", [10 ** 6, 1])
def test_contamination_equals_brute_force(spark, block):
    r = random.Random(4)
    few = ["la", "le", "lu", "É"]
    items = [(f"q{i}", " ".join(r.choices(few, k=14))) for i in range(8)]
    items += [("short", "one, two THREE"), ("long", " ".join(words(1, 50))), (None, " ".join(words(2, 12))), ("none", None), ("e", "!")]
    texts = [" ".join(r.choices(few, k=200)) for _ in range(10)]
    texts += ["x one two three y One-Two.three", " ".join(words(1, 50)[5:30]), " ".join(words(2, 12)), "one two", "", None]
    found = decontaminate.passages(table(spark, texts), spark.createDataFrame(items, "item_id string, text string"),
                                   block_words=block)
    got = {x["_row_id"]: (x["n_hit"], x["items"]) for x in found.collect()}
    want = {i: p[1:] for i, t in enumerate(texts) if (p := plain_contamination(t, items))[1]}
    assert got == want


def test_passages_are_cut_and_mostly_copied_texts_dropped(spark):
    item = " ".join(words(1, 30))
    docs = table(spark, [f"Before, {item} after.", item, "clean É", None])
    docs = docs.withColumn("text", docs.text)
    long = " ".join(words(5, 60))
    docs = docs.union(table(spark, [(9, f"{long} {item.upper()}! {long}")]))
    left = {r.doc_id: r.text for r in decontaminate.decontaminate(
        docs, spark.createDataFrame([("a", item)], "item_id string, text string")).collect()}
    assert left == {2: "clean É", 3: None, 9: f"{long} ! {long}"}


def test_contamination_of_odd_rows_and_without_items(spark):
    docs, none = odd_table(spark), spark.createDataFrame([], "item_id string, text string")
    assert decontaminate.passages(docs, none).count() == 0
    assert decontaminate.decontaminate(docs, none).count() == docs.count()


def plain_places(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(w))
          if w[i:i + len(p.split())] == p.split()]
    places = [i for i, _ in at]
    return (len(w), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in at})))


def test_licence_phrases_equal_brute_force(spark):
    texts = ["CC BY-NC, cc by cc-by; ccc by", "All rights  reserved.\nGeneral Public License", "xall rights reserved",
             "all rights reservedé all rights reserved", "all rights", "", None, "...", "general public license general public license"]
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
           for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert got == {i: plain_places(t) for i, t in enumerate(texts)}


def test_templates_equal_all_runs_of_words(spark):
    r = random.Random(2)
    pool = sorted({w for _, t, _ in licenses.TEMPLATES for w in t.split()}) + ["other", "plain"]
    texts = []
    for _ in range(80):
        parts = [[w for w in t.split() if r.random() < 0.9] + r.choices(pool, k=r.randint(0, 30)) for _, t, _ in r.sample(licenses.TEMPLATES, 3)]
        texts.append(" ".join(w + r.choice(["", "", ",", "\n#"]) for part in parts for w in part))
    got = {(x["_row_id"], x["label"]) for x in licenses.template_matches(table(spark, texts), licenses.TEMPLATES, 0.8).collect()}
    want = set()
    for i, text in enumerate(texts):
        w = re.findall("[a-z0-9]+", text)
        for label, t, telling in licenses.TEMPLATES:
            t = t.split()
            runs = [set(w[at:at + len(t)]) for at in range(max(1, len(w) - len(t) + 1))]
            if any(set(telling.split()) <= run and len(set(t) & run) >= 0.8 * len(set(t)) for run in runs):
                want.add((i, label))
    assert got == want and len({label for _, label in want}) > 5


def test_licences_are_told_apart(spark):
    wrapped = ("# Redistribution and use in source and binary forms, with or without\n"
               "# modification, are permitted provided that the following conditions are met:")
    texts = {"Licensed under CC BY 4.0": "cc-by", "The library was released under the BSD license.": "bsd",
             "He released the songs under a new license": "", wrapped: "bsd", "Released under the\nMIT License.": "mit",
             "All rights reserved\u0085": "", "All rights reserved\n": "reserved", "\u212aeep CC BY": "cc-by"}
    got = licenses.scan_licenses(table(spark, list(texts))).collect()
    assert {list(texts)[r.doc_id]: r.labels for r in got} == texts


def test_licences_of_odd_rows(spark):
    docs = odd_table(spark)
    assert licenses.scan_licenses(docs).count() == docs.count()
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_the_nearest_term():
    r = random.Random(3)
    terms = [toxicity.Term("".join(r.choice("abc") for _ in range(n)), False, 0.9, 0.7) for n in (4, 5, 6, 8, 9, 11) * 4]
    automaton = toxicity.Automaton(terms)
    for _ in range(1500):
        word = "".join(r.choice("abcd") for _ in range(r.randint(1, 12)))
        near = [d for t in terms if (d := edit_distance(word, t.text)) <= toxicity._edits(t.text)]
        found = automaton.match(word)
        assert (found[0] if found else None) == min(near, default=None)


def test_quoted_terms_weigh_less():
    automaton = toxicity.Automaton([toxicity.Term("idiot", False, 0.9, 0.7)])
    score = lambda t: toxicity.score_text(t, automaton, 0.02)
    assert score("you are an idiot.") > 0.5 and score("you are an idi0t") > 0.5
    assert score('he shouted "you idiot" at them') < 0.5
    assert score("") == score(None) == score("a fine day") < 0.1


def test_held_out_accuracy(spark, sf01):
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = toxicity.document_toxicity(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.9 * len(rows)


def test_toxicity_of_odd_rows(spark):
    docs = odd_table(spark)
    terms = toxicity.learn_from(docs, spark.createDataFrame([(1, None), (None, 1), (8, 0)], "doc_id long, toxic int"))
    assert terms == []
    assert all(r.score == pytest.approx(0.02) for r in toxicity.with_score(docs, terms).collect())
