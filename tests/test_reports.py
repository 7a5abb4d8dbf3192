"""Jobs whose results are held to quality figures, error bounds or the tables they save."""

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.text import int_text, is_blank, norm_code, num_text, trim_ws
from cartwheel.operators import readings
from cartwheel.plans import failure, mining, retail
from cartwheel.sources.tables import machine_readings, retail_lines


@pytest.fixture(scope="module")
def report(spark, sf01, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("report") / "tables")
    return failure.model_report_job(spark, sf01, out).first(), out


def test_report_names_the_ends_of_its_leaderboard(spark, report):
    row, out = report
    board = spark.read.parquet(f"{out}/leaderboard").orderBy(F.desc("metric"), "position").collect()
    assert len(board) == 7
    assert row.best_model == board[0].model and board[0].best
    assert board[-1].metric == min(r.metric for r in board) and row.worst_model in {
        r.model for r in board if r.metric == board[-1].metric}


def test_report_scores_every_usable_test_reading(spark, sf01, report):
    row, _ = report
    raw = machine_readings(spark, sf01)
    assert row.test_rows == failure.test_rows(raw).count()
    assert row.actual_0 + row.actual_1 == row.predicted_0 + row.predicted_1 == row.test_rows
    assert row.auc_roc_labels > 0.55


def test_report_sets_unusable_readings_aside(spark, sf01, report):
    raw = machine_readings(spark, sf01)
    aside = spark.read.parquet(f"{report[1]}/unusable_readings")
    assert aside.count() + readings.model_readings(raw).count() == readings.distinct_readings(raw).count()
    assert aside.where(readings.usable()).count() == 0


def test_batch_scoring_covers_every_reading(spark, sf01, report):
    scores = failure.batch_scoring_job(spark, sf01)
    distinct = readings.distinct_readings(machine_readings(spark, sf01))
    assert scores.count() == distinct.count()
    assert scores.where("probability IS NULL").count() == distinct.where(~readings.usable()).count()
    assert scores.where("probability < 0 OR probability > 1 OR prediction NOT IN (0, 1)").count() == 0


@pytest.mark.parametrize("job", [failure.logistic_job, failure.forest_job])
def test_failures_score_higher_than_sound_machines(spark, sf01, job):
    mean = {r.label: r.p for r in job(spark, sf01).groupBy("label").agg(F.avg("probability").alias("p")).collect()}
    assert mean[1.0] > mean[0.0]


def test_curated_lines_and_the_count_of_dropped_ones(spark, sf001, tmp_path):
    out = str(tmp_path / "curated")
    curated = retail.curate_job(spark, sf001, out)
    lines = retail_lines(spark, sf001)
    dropped = lines.where(is_blank("InvoiceNo")).count()
    counts = spark.read.parquet(f"{out}/counts").collect()
    assert [tuple(r) for r in counts] == [(lines.count(), dropped)]
    assert curated.count() == lines.count() - dropped


def test_curated_line_by_hand(spark):
    # Made-up invoice lines.
    rows = [(1, " C12 ", "Ab\t 1", "  red   cup ", "-2.9", "1/2/2011 8:05", "1.5", "7", " France "),
            (2, " ", "x", "y", "1", "1/2/2011 8:05", "1", "1", "z"),
            (3, "13", "b", " ", "many", "yesterday", "", "", None)]
    lines = spark.createDataFrame(rows, "line_no long, InvoiceNo string, StockCode string, Description string, "
                                        "Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, "
                                        "Country string")
    first, last = retail.curate(lines).orderBy("line_no").collect()
    assert tuple(first)[:9] == (1, "C12", True, "ab 1", "red cup", -2, 1.5, 7, "France")
    assert first.invoice_ts.isoformat() == "2011-01-02T08:05:00"
    assert tuple(last) == (3, "13", False, "b", None, None, None, None, None, None)


def test_distinct_customers_are_within_five_percent(spark, sf01):
    known = retail_lines(spark, sf01).select(trim_ws("Country").alias("country"), int_text("CustomerID").alias("c"))
    exact = dict(known.where("c IS NOT NULL").groupBy("country").agg(F.count_distinct("c")).collect())
    found = dict(retail.customers_by_country_job(spark, sf01).collect())
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())


def test_price_quantiles_have_nearly_the_asked_rank(spark, sf01):
    prices = retail_lines(spark, sf01).select(norm_code("StockCode").alias("code"), num_text("UnitPrice").alias("price"))
    ranks = prices.where("price IS NOT NULL").join(retail.unit_price_quantiles_job(spark, sf01), "code").groupBy(
        "code", "n_prices").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.count_if(F.col("price") < F.col(q)).alias(f"{q}_below") for q in ("p50", "p90", "p99")],
        *[F.count_if(F.col("price") <= F.col(q)).alias(f"{q}_upto") for q in ("p50", "p90", "p99")]).collect()
    assert ranks
    for r in ranks:
        assert r.n == r.n_prices
        for q, share in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert r[f"{q}_below"] - 1 <= (share + 0.01) * r.n and r[f"{q}_upto"] + 1 >= (share - 0.01) * r.n


def test_cleaned_descriptions_hold_no_stop_words(spark, sf001):
    sets = mining.clean_description_itemsets_job(spark, sf001)
    items = sets.select(F.explode("items").alias("item"))
    words = items.select(F.explode(F.split("item", " ")).alias("word")).distinct()
    assert sets.count() > 0
    assert words.where(F.col("word").isin(*retail.STOP_WORDS)).count() == 0


def test_approximate_itemsets_have_the_exact_supports(spark, sf001):
    exact = {tuple(r["items"]): r.freq for r in mining.frequent_itemsets_job(spark, sf001).collect()}
    n = retail.invoice_baskets_job(spark, sf001).count()
    found = {tuple(r["items"]): r.support for r in mining.approx_itemsets_job(spark, sf001).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - f / n) <= 0.01 for k, f in exact.items())
