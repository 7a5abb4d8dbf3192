import itertools
import math
import re

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import patterns as P
from cartwheel.plans import mining as MJ
from compare import assert_same, duck

EXACT = [
    (MJ.frequent_itemsets_job, MJ.FREQUENT_ITEMSETS_SQL),
    (MJ.description_itemsets_job, MJ.DESCRIPTION_ITEMSETS_SQL),
    (MJ.customer_itemsets_job, MJ.CUSTOMER_ITEMSETS_SQL),
    (MJ.confidence_rules_job, MJ.CONFIDENCE_RULES_SQL),
    (MJ.invoice_cross_sell_job, MJ.INVOICE_CROSS_SELL_SQL),
    (MJ.code_pair_counts_job, MJ.CODE_PAIR_COUNTS_SQL),
    (MJ.lift_rules_job, MJ.LIFT_RULES_SQL),
    (MJ.customer_affinity_job, MJ.CUSTOMER_AFFINITY_SQL),
    (MJ.description_cross_sell_job, MJ.DESCRIPTION_CROSS_SELL_SQL),
    (MJ.cross_sell_backtest_job, MJ.CROSS_SELL_BACKTEST_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_exact_against_reference_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql)


def small_baskets(spark):
    rows = [(1, ["a", "b", "c"]), (2, ["a", "b"]), (3, ["a", "c"]), (4, ["b"])]
    return spark.createDataFrame(rows, "InvoiceNo int, items array<string>")


def test_hand_checked_itemsets_rules_and_suggestions(spark):
    res = MJ.cross_sell(small_baskets(spark), 0.5, 0.6)
    sets = {tuple(r["items"]): r["freq"] for r in res.itemsets.collect()}
    assert sets == {("a",): 3, ("b",): 3, ("c",): 2, ("a", "b"): 2, ("a", "c"): 2}
    rules = {(tuple(r.antecedent), tuple(r.consequent)): (r.confidence, r.lift) for r in res.rules.collect()}
    assert rules[(("a",), ("b",))] == pytest.approx((2 / 3, 8 / 9))
    assert rules[(("c",), ("a",))] == pytest.approx((1.0, 4 / 3))
    assert len(rules) == 4
    sugg = {r.InvoiceNo: r.suggestions for r in res.suggestions.collect()}
    assert sugg == {1: [], 2: ["c"], 3: ["b"], 4: ["a"]}


def test_multi_item_consequents_and_infinite_conviction(spark):
    baskets = small_baskets(spark)
    model, n = P.fit(baskets, 0.25)
    rules = P.all_rules(P.itemsets(model), n, 1.0).collect()
    got = {(tuple(r.antecedent), tuple(r.consequent)): r for r in rules}
    assert got[(("a",), ("b", "c"))].lift == pytest.approx(4 / 3)
    assert got[(("c",), ("a", "b"))].lift == pytest.approx(1.0)
    assert math.isinf(got[(("c",), ("a",))].conviction)
    assert math.isinf(got[(("b", "c"), ("a",))].conviction)


def test_support_boundary_is_exact(spark):
    rows = [(i, ["a"]) for i in range(7)] + [(100 + i, ["b"]) for i in range(93)]
    df = spark.createDataFrame(rows, "k int, items array<string>")
    sets = {tuple(r["items"]) for r in MJ.frequent_itemsets(df, 0.07).collect()}
    assert sets == {("a",), ("b",)}


def brute_force(baskets, min_count):
    items = sorted({i for b in baskets for i in b})
    out = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, size):
            f = sum(1 for b in baskets if set(combo) <= set(b))
            if f >= min_count:
                out[combo] = f
                found = True
        if not found:
            break
    return out


def test_itemsets_equal_brute_force_on_random_baskets(spark):
    import random
    rnd = random.Random(7)
    baskets = [sorted(set(rnd.sample("abcdefgh", rnd.randint(0, 6)))) for _ in range(60)]
    df = spark.createDataFrame(list(enumerate(baskets)), "k int, items array<string>")
    got = {tuple(r["items"]): r["freq"] for r in MJ.frequent_itemsets(df, 0.15).collect()}
    assert got == brute_force(baskets, math.ceil(0.15 * 60))


def test_itemsets_of_many_blocks_are_exact(spark):
    import random
    rnd = random.Random(11)
    baskets = [sorted({"hot", *rnd.sample("abcdefgh", rnd.randint(0, 5))}) for _ in range(400)] + [[]] * 20
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    for size in (40, 1000):
        sets, n = P.fit(df, 0.1, block_size=size)
        assert n == 420 and {tuple(r["items"]): r["freq"] for r in sets.collect()} == {
            tuple(sorted(s)): f for s, f in brute_force(baskets, 42).items()}


def test_blocks_are_dealt_to_as_many_parts(spark):
    df = spark.createDataFrame([(["a", "b"],)] * 300 + [(["a"],)] * 120, "items array<string>")
    sets, _ = P.fit(df, 0.1, block_size=20)
    assert {tuple(r["items"]): r["freq"] for r in sets.collect()} == {("a",): 420, ("b",): 300, ("a", "b"): 300}
    plan = sets._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[direct_shuffle_partition_id\(block#\d+\)\], 21", plan)


def test_pair_counts_equal_brute_force(spark):
    import random
    rnd = random.Random(3)
    baskets = [sorted(set(rnd.sample("abcdefg", rnd.randint(0, 5)))) for _ in range(40)]
    df = spark.createDataFrame(list(enumerate(baskets)), "k int, items array<string>")
    got = {(r.code_a, r.code_b): r.n_baskets for r in P.pair_counts(df, len(baskets), 2).collect()}
    want = {}
    for b in baskets:
        for x, y in itertools.combinations(b, 2):
            want[(x, y)] = want.get((x, y), 0) + 1
    assert got == {k: v for k, v in want.items() if v >= 2}


def test_suggestions_exclude_held_items(spark, sf001):
    out = MJ.invoice_cross_sell_job(spark, sf001)
    assert out.where(F.size(F.array_intersect("items", "suggestions")) > 0).count() == 0


def test_reports_keep_their_sets_and_rules(spark, sf001, tmp_path):
    for job in (MJ.invoice_cross_sell_job, MJ.customer_affinity_job):
        out = str(tmp_path / job.__name__)
        result = job(spark, sf001, out)
        sets, rules = spark.read.parquet(f"{out}/itemsets"), spark.read.parquet(f"{out}/rules")
        assert result.count() > 0 and sets.count() > 0 and rules.count() > 0
        both = rules.select(F.array_sort(F.concat("antecedent", "consequent")).alias("items"))
        assert both.join(sets, "items", "left_anti").count() == 0


def test_rules_are_tested_on_other_baskets(spark):
    train = [["a", "b"]] * 6 + [["a", "c"]] * 2 + [["d"]] * 2
    rules = P.single_consequent_rules(P.itemsets(P.fit(spark.createDataFrame([(x,) for x in train], "items array<string>"), 0.2)[0]), 10, 0.5)
    test = [["a", "b"], ["a"], ["b", "x"], [], ["b", "c"]]
    df = spark.createDataFrame(list(enumerate(test)), "k long, items array<string>")
    out = {(*r.antecedent, *r.consequent): tuple(r)[-4:] for r in P.backtest(df, rules, "k").collect()}
    assert out == {("a", "b"): (2, 1, 0.5, pytest.approx(0.5 / 0.6)), ("b", "a"): (3, 1, pytest.approx(1 / 3), pytest.approx(1 / 3 / 0.4)),
                   ("c", "a"): (1, 0, 0.0, 0.0)}
    nobody = {r[-4:] for r in map(tuple, P.backtest(df.where("k = 3"), rules, "k").collect())}
    assert nobody == {(0, 0, None, None)}


def test_an_item_of_most_baskets_is_no_join_key_of_its_own(spark):
    baskets = spark.createDataFrame([(i, ["hot", f"x{i % 3}"]) for i in range(3000)], "k long, items array<string>")
    rules = spark.createDataFrame([(["hot"], ["x0"]), (["hot", "x1"], ["x2"])], "antecedent array<string>, consequent array<string>")
    hot = P.applying(baskets, rules, "k").groupBy("antecedent").count()
    assert {tuple(r.antecedent): r["count"] for r in hot.collect()} == {("hot",): 3000, ("hot", "x1"): 1000}
    keys = baskets.groupBy(F.pmod(F.xxhash64("k"), F.lit(P.SALTS))).count().agg(F.max("count")).first()[0]
    assert keys < 3000 / 20


def test_each_block_has_a_task_of_its_own(spark):
    rows = P.by_block(spark.range(4000).select((F.col("id") % 40).cast("int").alias("block")), 40)
    per_task = rows.groupBy(F.spark_partition_id()).agg(F.count_distinct("block").alias("n")).collect()
    assert [r.n for r in per_task] == [1] * 40


def test_tasks_that_build_baskets_follow_the_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(MJ.B, "LINES_PER_TASK", 10)
    lines = spark.range(300).select(F.col("id").cast("string").alias("InvoiceNo"), (F.col("id") % 50).cast("string").alias("CustomerID"),
                                    F.lit("mug").alias("Description"), F.lit("m1").alias("StockCode"), F.lit("1").alias("Quantity"))
    assert MJ.B.invoice_baskets(lines).rdd.getNumPartitions() == 30
    assert MJ.B.customer_baskets(lines).rdd.getNumPartitions() == 30
    assert {r.CustomerID: r["items"] for r in MJ.B.customer_baskets(lines).collect()} == {str(i): ["mug"] for i in range(50)}


def test_suggestions_by_block_shuffle_only_baskets_and_rules(spark, monkeypatch):
    monkeypatch.setattr(P, "BASKETS_PER_BLOCK", 7)
    baskets = spark.createDataFrame([(i, [x for x in "abcd" if i % (ord(x) - 95)]) for i in range(60)], "k long, items array<string>")
    known = [(["a"], ["b"]), (["a", "c"], ["d"]), (["d"], ["a"])]
    found = P.suggest(baskets, spark.createDataFrame(known, "antecedent array<string>, consequent array<string>"), "k")
    assert found.rdd.getNumPartitions() == 9
    assert {r.k: r.suggestions for r in found.collect()} == {
        r.k: sorted({c[0] for a, c in known if set(a) <= set(r["items"])} - set(r["items"])) for r in baskets.collect()}
    none = P.suggest(baskets, spark.createDataFrame([], "antecedent array<string>, consequent array<string>"), "k")
    assert {tuple(r.suggestions) for r in none.collect()} == {()} and none.count() == 60
