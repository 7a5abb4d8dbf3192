"""Cases that once met a limit: long lines, outlying positions, large itemsets and baskets."""

from itertools import combinations

from pyspark.sql import functions as F

from cartwheel.operators import patterns, scan
from cartwheel.plans import failure, retail


def test_ordinals_with_an_outlier_are_balanced(spark):
    positions = spark.range(5000).select((F.col("id") * 3).alias("line_no")).union(
        spark.createDataFrame([(10 ** 15,)], "line_no long"))
    rows = scan.ordinals(positions, "line_no").orderBy("line_no").collect()
    assert [r.ordinal for r in rows] == list(range(5001))
    sizes = [r["count"] for r in scan.with_quantile_bucket(positions, "line_no", 20).groupBy("_bucket").count().collect()]
    assert len(sizes) >= 18 and max(sizes) <= 500


def test_rules_of_large_itemsets_are_split_without_limit(spark):
    items = list("abcdefgh")
    sets = [(list(c), 4) for n in range(1, 9) for c in combinations(items, n)]
    rules = patterns.all_rules(spark.createDataFrame(sets, "items array<string>, freq long"), 4)
    assert rules.count() == sum(2 ** len(s) - 2 for s, _ in sets)


def test_pairs_of_a_basket_with_4000_codes(spark):
    basket = spark.range(1).select(F.transform(F.sequence(F.lit(1), F.lit(4000)), lambda i: F.format_string(
        "%05d", i)).alias("items"))
    assert patterns.pair_counts(basket, 1, min_count=1).count() == 4000 * 3999 // 2


def test_pivot_adds_up_to_totals(spark, sf001, tmp_path):
    wide = retail.customer_item_pivot_job(spark, sf001)
    wide.write.parquet(str(tmp_path / "wide"))
    columns = [F.col(f"`{c}`") for c in wide.columns if c != "CustomerID"]
    total = F.aggregate(F.array(*columns), F.lit(0.0), lambda so_far, x: so_far + x)
    got = dict(wide.select("CustomerID", total).collect())
    lines = retail.B.item_totals(spark.read.parquet(f"{sf001}/retail_lines.parquet"))
    want = dict(lines.groupBy("CustomerID").agg(F.sum("total")).collect())
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-6 for k in want)


def test_pivot_cleans_names_once_and_groups_totals_once(spark):
    lines = spark.createDataFrame([("1", "c", " red  Mug", "2"), ("1", "c", "RED MUG", "-1"), ("2", "c", "other", "5"), ("2", "d", None, "x")],
                                  "InvoiceNo string, CustomerID string, Description string, Quantity string")
    wide = retail.B.pivot_totals(lines, ["Red Mug", "Blue Mug"])
    assert sorted(map(tuple, wide.collect())) == [("c", 0.0, 1.0, 5.0), ("d", 0.0, 0.0, 0.0)]
    plan = wide._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 2 and plan.count("upper(") == 1


def test_roc_areas_carry_the_given_column_names(spark, sf001):
    assert {r.feature for r in failure.feature_roc_auc_job(spark, sf001).collect()} == {
        "air_temperature_k", "process_temperature_k", "rotational_speed_rpm", "torque_nm", "tool_wear_min"}
